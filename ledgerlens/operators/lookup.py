"""Lookups by string key that avoid a shuffle when the table is small."""

import json
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    crc32,
    expr,
    get,
    monotonically_increasing_id,
    posexplode,
    transform,
    try_element_at,
)

from ledgerlens.functions.columns import nested_literal, create_local_dataframe
from ledgerlens.operators.joins import join_table
from ledgerlens.sources.scratch import materialize

MAX_INLINE_ROWS = 20_000
INLINE_BYTES = 2 << 20
MAX_INLINE_ENTRY_BYTES = 4 << 10


class Lookup:
    """Lookup table mapping a unique string ``key`` to a ``value``. Null or missing keys return null.

    A small table is inlined into the query plan as a literal, which also works inside array functions.
    A larger one is materialized and joined.
    """

    def __init__(self, table: DataFrame):
        table = table.filter("key IS NOT NULL")
        self._value_type = dict(table.dtypes)["value"]
        self._spark = table.sparkSession
        self._stored = self._maps = None
        if (entries := _collect_if_small(table)) is not None:
            # Spark map lookups are linear scans, so hash the entries into many small maps.
            self._maps = [{} for _ in range(len(entries) // 2 + 1)]
            for entry in entries:
                key = entry["key"]
                self._maps[zlib.crc32(key.encode()) % len(self._maps)][key] = entry.get(
                    "value"
                )
        else:
            self._stored = materialize(table.select("key", "value"))

    @property
    def table(self) -> DataFrame:
        """Return the entries as a DataFrame without recomputing them."""
        if self._maps is None:
            return self._stored
        entries = [
            {"key": key, "value": value}
            for bucket in self._maps
            for key, value in bucket.items()
        ]
        return create_local_dataframe(
            self._spark, entries, f"key string, value {self._value_type}"
        )

    def one(self, df: DataFrame, keys: dict[str, Column]) -> DataFrame:
        """Add a column of lookup values for each (column name, key expression) pair in ``keys``."""
        if self._maps is not None:
            # Look up all keys together so the table is inlined into the plan only once.
            with_values = self.each(df, array(*keys.values()), "_values")
            value_columns = {
                name: expr(f"get(_values, {index})") for index, name in enumerate(keys)
            }
            return with_values.withColumns(value_columns).drop("_values")
        for name, key in keys.items():
            df = join_table(
                df.withColumn("_key", key),
                self.table.toDF("_key", name),
                ["_key"],
                "left",
            )
        return df.drop("_key")

    def each(self, df: DataFrame, keys: Column, name: str) -> DataFrame:
        """Look up each element of the ``keys`` array and add the values, in order, as the array column ``name``."""
        if self._maps is not None:
            return df.withColumn(name, transform(keys, self._inline))
        # Materialize to evaluate the keys once and keep the row IDs stable for joining the values back.
        with_row_ids = materialize(
            df.withColumns({"_keys": keys, "_row": monotonically_increasing_id()})
        )
        exploded_keys = with_row_ids.select(
            "_row", posexplode("_keys").alias("position", "key")
        )
        values = (
            join_table(
                exploded_keys,
                self.table,
                ["key"],
                "left",
                spread_by=["_row", "position"],
            )
            .groupBy("_row")
            .agg(
                expr("sort_array(collect_list(struct(position, value))).value").alias(
                    name
                )
            )
        )
        joined = with_row_ids.drop("_keys").join(values, "_row", "left").drop("_row")
        return joined.withColumn(
            name, coalesce(name, nested_literal([], f"array<{self._value_type}>"))
        )

    def _inline(self, key: Column) -> Column:
        maps = nested_literal(self._maps, f"array<map<string, {self._value_type}>>")
        return try_element_at(
            get(maps, (crc32(key.cast("binary")) % len(self._maps)).cast("int")), key
        )


def _collect_if_small(table: DataFrame) -> list[dict] | None:
    """Collect all entries, or return None if they exceed the inline limits. The amount fetched is always bounded."""
    serialized = table.selectExpr("to_json(struct(key, value)) AS entry")
    size_limited = serialized.selectExpr(
        f"if(octet_length(entry) <= {MAX_INLINE_ENTRY_BYTES}, entry, NULL)"
    )
    entries = [entry for (entry,) in size_limited.take(MAX_INLINE_ROWS + 1)]
    if (
        len(entries) > MAX_INLINE_ROWS
        or None in entries
        or sum(map(len, entries)) > INLINE_BYTES
    ):
        return None
    return [json.loads(entry) for entry in entries]
