"""Read and write web pages as WARC archives. The writer deduplicates payloads; the reader salvages corrupt files."""

import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, struct
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlens.llm.frames import materialise_lookup_table, store
from ledgerlens.llm.shared_files import create_output_dir, open_file, write_file
from ledgerlens.llm.warc_format import (
    MAX_RECORD_BYTES,
    Gap,
    Record,
    build_gzip_record,
    salvage_records,
)
from ledgerlens.schema import require_columns
from ledgerlens.session import shuffle_partitions

ARCHIVE_BYTES = 64 << 20
MIN_REVISIT_BYTES = 100
PAGE_ID_FIELD = "Page-ID"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BATCH_BYTES = 8 << 20
_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "inflated_offset": pa.int64(),
        "inflated_length": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write ``(page_id, url, html)`` to a new directory of ``.warc.gz`` files; return ``(file, records, bytes)``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a
    response record and the others become revisit records. Null html gives an empty payload, payloads are never
    truncated, and a missing URL defaults to ``urn:page:<id>``. Duplicate rows produce duplicate records, rows with
    a null id are dropped, and other columns are ignored. ``captured_at`` defaults to the current time.
    """
    require_columns(pages, ("page_id", "url", "html"), "pages")
    output_dir = create_output_dir(pages.sparkSession, path)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.where("page_id IS NOT NULL").selectExpr(
        "CAST(page_id AS long) AS page_id",
        "coalesce(nullif(url, ''), concat('urn:page:', page_id)) AS url",
        "CAST(coalesce(html, '') AS binary) AS payload",
        "sha2(coalesce(html, ''), 256) AS digest",
    )
    digests = store(
        captures.where(length("payload") >= min_revisit_bytes).drop("payload")
    )
    first_page = F.min(struct("page_id", "url")).alias("original")
    copy_count = count("*").alias("copies")
    originals = store(
        digests.groupBy("digest")
        .agg(first_page, copy_count)
        .where("copies > 1")
        .drop("copies")
    )
    revisits = (
        digests.join(originals, "digest")
        .where("page_id > original.page_id")
        .drop("url")
        .distinct()
    )
    revisits = materialise_lookup_table(
        revisits, "length(digest) + octet_length(original.url)"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _build_page_record(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        for file_index, archive in enumerate(
            _filled(((member, len(member)) for member in members), archive_bytes)
        ):
            file_name = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_index:05d}.warc.gz"
            )
            content = b"".join(archive)
            write_file(f"{output_dir}/{file_name}", content)
            yield pa.RecordBatch.from_pylist(
                [{"file": file_name, "records": len(archive), "bytes": len(content)}]
            )

    # Sort so that a retried task writes identical files.
    sorted_captures = captures.join(
        revisits, ["page_id", "digest"], "left"
    ).sortWithinPartitions("page_id", "digest", "url")
    return store(
        sorted_captures.mapInArrow(
            write_partition, "file string, records long, bytes long"
        )
    )


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path``, returning a row per valid record or corrupt byte range.

    ``file``, ``offset`` and ``length`` locate each row. A valid record has null ``damage``, header ``fields`` keyed
    by lower-case name, and a ``payload``. For gaps and records larger than ``max_record_bytes``, ``damage`` names
    the failed check. Rows from a gzip member report the member's location, and ``inflated_offset`` and
    ``inflated_length`` locate a gap within its decompressed content. Each file is streamed by a single task.
    """
    listing = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
            with open_file(uri) as file:
                for rows in _filled(
                    (
                        _build_entry(uri, entry)
                        for entry in salvage_records(file, max_record_bytes)
                    ),
                    _BATCH_BYTES,
                ):
                    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)

    uris = listing.select("_metadata.file_path").repartition(
        shuffle_partitions(spark), "file_path"
    )
    return uris.mapInArrow(read_partition, from_arrow_schema(_ENTRY_SCHEMA))


def quarantine_log(entries: DataFrame) -> DataFrame:
    """Return the corrupt byte ranges from ``read_archives``, each with the check that failed."""
    return entries.where("damage IS NOT NULL").drop("fields", "payload")


def page_index(entries: DataFrame) -> DataFrame:
    """Index the response and revisit records from ``read_archives``, using the payloads that were actually read.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256), ``record_type``, ``refers_to`` and ``url``.
    A revisit takes its size, digest and ``refers_to`` from its response; they are null if that response is missing.
    """
    records = store(
        entries.where("fields['warc-type'] IN ('response', 'revisit')").selectExpr(
            f"try_cast(fields['{PAGE_ID_FIELD.lower()}'] AS long) AS page_id",
            "CAST(length(payload) AS long) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "fields['warc-type'] AS record_type",
            "fields['warc-target-uri'] AS url",
            "coalesce(fields['warc-refers-to'], fields['warc-record-id']) AS response_id",
        )
    )
    responses = records.where("record_type = 'response'")
    targets = responses.select(
        "response_id",
        col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    revisits = records.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_revisits = revisits.join(store(targets.distinct()), "response_id", "left")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _build_page_record(page: dict, date: str) -> bytes:
    original = page["original"]
    http_header = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode()
    block = http_header if original else http_header + page["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: str(page["page_id"]),
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original["page_id"], page["digest"], date),
            "WARC-Refers-To-Target-URI": quote(
                original["url"], safe=string.punctuation
            ),
            "WARC-Refers-To-Date": date,
        }
    return build_gzip_record(fields, block)


def _record_id(page_id: int, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{date}').urn}>"


def _build_entry(uri: str, entry: Record | Gap) -> tuple[dict, int]:
    """Return a ``read_archives`` row and its approximate size in bytes."""
    location = {"file": uri, "offset": entry.start, "length": entry.end - entry.start}
    if isinstance(entry, Gap):
        if entry.inflated is not None:
            location |= {
                "inflated_offset": entry.inflated.start,
                "inflated_length": len(entry.inflated),
            }
        return location | {"damage": entry.reason}, len(uri)
    size = len(entry.payload) + sum(map(len, entry.fields.values()))
    return location | {"fields": entry.fields, "payload": entry.payload}, size


def _filled(
    sized_values: Iterator[tuple[object, int]], target_size: int
) -> Iterator[list]:
    """Batch ``(value, size)`` pairs into lists of values, flushing each once it reaches ``target_size``."""
    batch, batch_size = [], 0
    for value, size in sized_values:
        batch.append(value)
        batch_size += size
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
