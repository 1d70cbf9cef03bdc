"""Validate the binary target and build a leakage-safe view of the modelling table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from ledgerlens.functions.columns import to_aliased_columns
from ledgerlens.functions.numbers import finite_sql
from ledgerlens.schema import (
    CATEGORICAL_PREDICTORS,
    CUSTOMER,
    MODELLING_TYPES,
    NUMERIC_PREDICTORS,
    TARGET,
    require_columns,
)


def labelled_rows(df: DataFrame, label_col: str = TARGET) -> DataFrame:
    """Return the rows labelled 0 or 1."""
    return df.filter(f"`{label_col}` IN (0, 1)")


def unlabelled_rows(df: DataFrame, label_col: str = TARGET) -> DataFrame:
    """Return the rows whose label is null or any value other than 0 or 1."""
    return df.filter(f"`{label_col}` IS NULL OR `{label_col}` NOT IN (0, 1)")


def check_target(
    df: DataFrame, label_col: str = TARGET, strict: bool = False
) -> DataFrame:
    """Return one row of label counts. With ``strict``, raise unless both classes occur and every label is 0 or 1."""
    count_exprs = {
        "customers": "count(*)",
        "negatives": f"count_if(`{label_col}` = 0)",
        "positives": f"count_if(`{label_col}` = 1)",
        "null_labels": f"count_if(`{label_col}` IS NULL)",
        "other_labels": f"count_if(`{label_col}` NOT IN (0, 1))",
    }
    report = df.agg(*to_aliased_columns(count_exprs)).selectExpr(
        "*",
        "try_divide(positives, negatives + positives) AS target_rate",
        "negatives > 0 AND positives > 0 AND negatives + positives = customers AS passed",
    )
    if strict and not (label_stats := report.first()).passed:
        raise ValueError(
            f"{label_col} must hold both 0 and 1 and nothing else; found {label_stats.asDict()}."
        )
    return report


def count_classes(df: DataFrame) -> dict[int, int]:
    """Return the row counts of classes 0 and 1."""
    label_stats = check_target(df).first()
    return {0: label_stats.negatives, 1: label_stats.positives}


def model_frame(df: DataFrame) -> DataFrame:
    """Select the key, predictors and target of the labelled rows, so no other column can leak into a model."""
    require_columns(df, MODELLING_TYPES, "modelling")
    if not all((class_counts := count_classes(df)).values()):
        raise ValueError(
            f"{TARGET} needs both classes, but its rows per class are {class_counts}."
        )
    numeric_exprs = [f"{finite_sql(name)} AS {name}" for name in NUMERIC_PREDICTORS]
    return labelled_rows(df).selectExpr(
        CUSTOMER, *numeric_exprs, *CATEGORICAL_PREDICTORS, f"int({TARGET}) AS {TARGET}"
    )


def balanced_weights(class_counts: Mapping[int, int]) -> list[float]:
    """Return the row weights for classes 0 and 1 that give both classes the same total weight."""
    total = sum(class_counts.values())
    return [
        total / (2 * class_counts[label]) if class_counts.get(label) else 0.0
        for label in (0, 1)
    ]


def class_weight(class_counts: Mapping[int, int]) -> Column:
    """Return a ``row_weight`` column with each labelled row's balanced class weight."""
    negative_weight, positive_weight = balanced_weights(class_counts)
    return (
        when(col(TARGET) == 1, positive_weight)
        .otherwise(negative_weight)
        .alias("row_weight")
    )
