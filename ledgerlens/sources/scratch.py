"""Intermediate tables stored in the shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources import files

_CLEANUP_CALLBACKS: ContextVar[list[Callable]] = ContextVar("removals")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single machine may leave it unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{Path(tempfile.gettempdir()).resolve()}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory, deleted when the enclosing ``scratch_scope`` exits, or else on application exit."""
    scratch_dir = f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    _CLEANUP_CALLBACKS.get([]).append(files.make_temporary_folder(spark, scratch_dir))
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit so that long-running jobs do not accumulate them."""
    token = _CLEANUP_CALLBACKS.set(callbacks := [])
    try:
        yield
    finally:
        _CLEANUP_CALLBACKS.reset(token)
        for cleanup in callbacks:
            cleanup()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to scratch Parquet and read it back, so that downstream steps do not recompute it."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'table')}/rows"
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)
