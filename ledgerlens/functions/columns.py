"""Literal and projection helpers that keep query plans small."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, from_json, inline, lit


def nested_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build a nested literal from JSON, which Catalyst constant-folds once at planning time."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def create_local_dataframe(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from records without using a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(records, f"array<struct<{schema}>>"))
    )


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert ``{name: SQL expression}`` to aliased columns."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_column_evaluated_once(
    df: DataFrame, col_name: str, expression: Column
) -> DataFrame:
    """Add an expensive column that is evaluated exactly once per row.

    Catalyst inlines a regular column's expression into every pushed-down filter, but does not push a
    filter through the generator that produces its input.
    """
    return df.withColumn(col_name, explode(array(expression)))


def explode_variants(df: DataFrame, variants: Sequence[Column]) -> DataFrame:
    """Explode each row into one row per struct in ``variants``, appending the struct's fields as columns.

    Each large struct is evaluated in a separate step, because the JVM does not compile oversized generated methods.
    """
    wide_df = df
    variant_cols = [f"_variant_{index}" for index in range(len(variants))]
    for col_name, variant in zip(variant_cols, variants):
        wide_df = with_column_evaluated_once(wide_df, col_name, variant)
    return wide_df.select(*df.columns, inline(array(*variant_cols)))
