"""Joins and per-key aggregations that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from ledgerlens.session import shuffle_partitions
from ledgerlens.sources import files
from ledgerlens.sources.scratch import materialize

BROADCAST_BYTES = 64 << 20


def join_table(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    key_rows: str | None = None,
    spread_by: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Join ``rows`` (inner or left) to a materialized ``table`` that has one row per join key.

    The table is broadcast if it is small enough. Otherwise both sides are shuffled, and each key with more
    rows than an average partition is salted across as many partitions as needed. This requires row counts, so
    streams must be joined per micro-batch.

    ``key_rows`` names a column of ``table`` with precomputed row counts per key, which avoids recounting.
    ``spread_by`` names the columns hashed to compute the salt; it defaults to all atomic-typed columns.
    ``partitions`` sets the shuffle partition count, and thus the rows sorted per task; by default Spark chooses.
    """
    keys = list(keys)
    if _fits_broadcast(table):
        return rows.join(broadcast(table), keys, how)

    num_partitions = partitions or shuffle_partitions(rows.sparkSession)
    key_counts = (
        table.select(*keys, key_rows)
        if key_rows
        else materialize(rows.groupBy(keys).count())
    )
    skewed_keys = broadcast(
        _find_skewed_keys(key_counts.toDF(*keys, "_rows"), num_partitions)
    )
    atomic_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    # Null keys never match, so they can be spread across all partitions.
    has_null_key = expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    num_salts = when(has_null_key, num_partitions).otherwise(coalesce("_salts", lit(1)))
    left = rows.join(skewed_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(*(spread_by or atomic_columns)), num_salts)
    )
    right = table.join(skewed_keys, keys, "left").withColumn(
        "_salt", expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
    )
    left, right = left.drop("_salts"), right.drop("_salts")
    if partitions:
        left, right = (
            side.repartition(partitions, *keys, "_salt") for side in (left, right)
        )
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def _fits_broadcast(table: DataFrame) -> bool:
    # Compressed files can hold large rows, so check the uncompressed size as well as the size on disk.
    if not files.is_smaller_than(table, BROADCAST_BYTES // 4):
        return False
    size_bytes = table.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def _find_skewed_keys(key_counts: DataFrame, partitions: int) -> DataFrame:
    """Return salt counts for keys with more rows than an average partition (fewer than ``partitions`` keys)."""
    rows_per_partition = max(
        1.0, (key_counts.agg(F.sum("_rows")).first()[0] or 0) / partitions
    )
    skewed_keys = key_counts.filter(col("_rows") > rows_per_partition)
    return materialize(
        skewed_keys.withColumn(
            "_salts", ceil(col("_rows") * 4 / rows_per_partition)
        ).drop("_rows")
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order``. Aggregates map-side before the shuffle."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        max_by(struct(*value_columns), order).alias("_row")
    )
    return latest.selectExpr(
        *[f"`{name}`" if name in keys else f"_row.`{name}`" for name in rows.columns]
    )


def sum_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key, preserving column names and types."""
    return rows.groupBy(*keys).agg(
        *[
            expr(f"cast(sum(`{name}`) AS {dtype}) AS `{name}`")
            for name, dtype in rows.dtypes
            if name not in keys
        ]
    )
