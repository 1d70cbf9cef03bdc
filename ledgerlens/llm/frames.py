"""DataFrame helpers shared by the corpus operators."""

from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
)

from ledgerlens.schema import require_columns
from ledgerlens.session import setting
from ledgerlens.sources.scratch import materialize

BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 48
# Spark and Arrow types for half-open ranges of word positions.
SPANS_SQL_TYPE = "array<struct<start: bigint, end: bigint>>"
SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_texts(documents_df: DataFrame, **extra_columns: Column | None) -> DataFrame:
    """Select ``doc_id``, the sanitised ``text`` and any ``extra_columns``, dropping rows with a null id."""
    require_columns(documents_df, ("doc_id", "text"), "documents")
    columns = {"doc_id": col("doc_id").cast("long"), "text": sanitise_text("text")}
    columns |= {
        name: column for name, column in extra_columns.items() if column is not None
    }
    return documents_df.select(
        *(column.alias(name) for name, column in columns.items())
    ).filter("doc_id IS NOT NULL")


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose their shard count."""
    return texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which shuffle files are deleted when a query ends, rather than at the next JVM GC."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def store(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory and clean up its upstream shuffle files."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def materialise_lookup_table(df: DataFrame, array_bytes_expr: str = "0") -> DataFrame:
    """Materialise a narrow lookup table for joining to the texts, and broadcast it if it is small enough.

    ``array_bytes_expr`` is a SQL expression for the size of a row's arrays. Larger tables use a shuffle join.
    """
    stored_df = store(df)
    estimated_bytes = (
        stored_df.agg(F.sum(expr(array_bytes_expr) + _ROW_BYTES)).first()[0] or 0
    )
    return broadcast(stored_df) if estimated_bytes <= BROADCAST_BYTES else stored_df
