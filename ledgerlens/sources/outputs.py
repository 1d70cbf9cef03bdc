"""Versioned job outputs with atomic commits.

A run writes its tables to a new version directory, then writes a commit marker under ``_commits``. Readers
use the latest committed version, so a successful run replaces the previous result atomically and an
interrupted run has no visible effect. Concurrent writers to the same output are not supported.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlens.sources import files

SCHEMA_FILE = "_schema.json"
_COMMITS_DIR = "_commits"
_COMMIT_MARKER_PATTERN = re.compile(r"(\d+)-(.*)")
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# An unquoted empty field is always null. A nullValue that never occurs in the data preserves a quoted "" as a string.
CSV_READ_OPTIONS = {**_CSV_DIALECT, "multiLine": True, "nullValue": "\ufffenull\ufffe"}


@dataclass(frozen=True)
class Version:
    """The tables and JSON documents of one run. Table write methods return a DataFrame over the written data."""

    spark: SparkSession
    root: str
    number: int
    label: str

    @property
    def folder(self) -> str:
        return f"{self.root}/v{self.number:06d}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        df.write.parquet(self.path(name), partitionBy=list(partition_by) or None)
        self._store_schema(name, df)
        return self.read_table(name)

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema(name)).parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write CSV with a header, preserving numeric precision, microseconds, whitespace and line breaks."""
        df.write.options(**_CSV_DIALECT, lineSep="\n").csv(self.path(name))
        self._store_schema(name, df)
        return self.read_csv(name)

    def read_csv(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema(name)).options(
            **CSV_READ_OPTIONS, lineSep="\n"
        )
        return reader.csv(self.path(name))

    def write_json(self, name: str, document: dict) -> None:
        files.write_json(self.spark, self.path(name), document)

    def read_json(self, name: str) -> dict:
        return files.read_json(self.spark, self.path(name))

    def schema(self, name: str) -> StructType:
        """Load a table's schema from its sidecar file, which preserves column types for CSV and empty tables."""
        return StructType.fromJson(self.read_json(f"{name}/{SCHEMA_FILE}"))

    def _store_schema(self, name: str, df: DataFrame) -> None:
        self.write_json(f"{name}/{SCHEMA_FILE}", df.schema.jsonValue())


class VersionedOutput:
    """The committed versions of an output directory, ordered oldest first."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        markers = map(
            _COMMIT_MARKER_PATTERN.fullmatch,
            files.list_names(spark, f"{self.root}/{_COMMITS_DIR}"),
        )
        versions = [
            Version(spark, self.root, int(marker[1]), unquote(marker[2]))
            for marker in markers
            if marker
        ]
        self.versions = sorted(versions, key=lambda version: version.number)

    def current(self) -> Version:
        if not self.versions:
            raise FileNotFoundError(f"Nothing has been published to {self.root}")
        return self.versions[-1]

    def find(self, label: str) -> Version | None:
        """Return the latest version published with ``label``, or None."""
        return next(
            (version for version in reversed(self.versions) if version.label == label),
            None,
        )

    @contextmanager
    def publish(self, label: str = "") -> Iterator[Version]:
        """Yield a new version and commit it if the block exits without an exception."""
        version_number = self.versions[-1].number + 1 if self.versions else 1
        while files.exists(
            self.spark,
            (version := Version(self.spark, self.root, version_number, label)).folder,
        ):
            version_number += 1
        yield version
        files.write_bytes(
            self.spark,
            f"{self.root}/{_COMMITS_DIR}/{version_number:06d}-{quote(label, safe='')}",
        )
        self.versions.append(version)


@dataclass(frozen=True)
class PipelineRun:
    """A named pipeline run in which each stage has its own output directory under ``root``."""

    spark: SparkSession
    root: str
    name: str

    def stage(self, stage_name: str, job: Callable[[str], Version]) -> Version:
        """Return this run's published output for the stage, or run ``job(output_dir)`` if there is none."""
        output_dir = f"{self.root}/{stage_name}"
        return VersionedOutput(self.spark, output_dir).find(self.name) or job(
            output_dir
        )


def resolve(spark: SparkSession, path: str) -> str:
    """Resolve an input path and check that it exists. ``<output>/<table>`` resolves to the output's latest version."""
    path = str(path).rstrip("/")
    if files.exists(spark, f"{path}/{_COMMITS_DIR}"):
        raise FileNotFoundError(
            f"{path} is the output folder of a job; name one of its tables, as {path}/<table>"
        )
    if files.exists(spark, path):
        return path
    root, _, table_name = path.rpartition("/")
    versions = VersionedOutput(spark, root or ".").versions
    if versions and files.exists(spark, versions[-1].path(table_name)):
        return versions[-1].path(table_name)
    raise FileNotFoundError(f"No input at {path}")
