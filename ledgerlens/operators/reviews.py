"""Clean raw reviews, derive their sentiment, upsert them by key and run integrity checks."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from ledgerlens.functions.columns import to_aliased_columns, with_column_evaluated_once
from ledgerlens.functions.numbers import finite_or_null
from ledgerlens.functions.times import parse_time, utc_date
from ledgerlens.operators.joins import latest_per_key
from ledgerlens.operators.lookup import Lookup
from ledgerlens.schema import REVIEW_CONTENT, require_columns

# Predictions with confidence below this threshold are labelled neutral.
NEUTRAL_THRESHOLD = 0.70
VALID_RATING = "coalesce(rating BETWEEN 1 AND 5, false)"
CLEAN_COLUMNS = ("review_id", *REVIEW_CONTENT, "collected_at")

_TRIMMED_TEXT = r"btrim(review_text, ' \t\r\n')"


class ReviewValidator:
    """Splits raw reviews into valid and rejected rows."""

    def __init__(self, banks: DataFrame):
        require_columns(banks, ("app_id", "bank_id"), "bank")
        self._bank_of_app = Lookup(
            banks.groupBy(col("app_id").alias("key")).agg(
                F.min("bank_id").alias("value")
            )
        )

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Return the latest valid version of each review, so a newer invalid version never replaces a valid one."""
        valid_df = (
            self._screen(raw_df)
            .filter("reason IS NULL")
            .withColumn("review_text", F.expr(_TRIMMED_TEXT))
        )
        return latest_per_key(
            valid_df.select(*CLEAN_COLUMNS), ["review_id"], "collected_at"
        )

    def rejected(self, raw_df: DataFrame) -> DataFrame:
        """Return the invalid rows unchanged, with the first rejection ``reason`` that applies."""
        return (
            self._screen(raw_df)
            .filter("reason IS NOT NULL")
            .select(*raw_df.columns, "reason")
        )

    def rejections_by_app(self, raw_df: DataFrame) -> DataFrame:
        """Count invalid rows per app and ``reason``, with their share of all the app's raw rows."""
        counts = (
            self._screen(raw_df)
            .groupBy("app_id", "reason")
            .agg(count("*").alias("rejected_rows"))
        )
        share_expr = (
            "rejected_rows / sum(rejected_rows) OVER (PARTITION BY app_id) AS share"
        )
        return counts.selectExpr("*", share_expr).filter("reason IS NOT NULL")

    def _screen(self, raw_df: DataFrame) -> DataFrame:
        with_bank = self._bank_of_app.one(raw_df, {"bank_id": col("app_id")})
        reason_expr = f"""CASE WHEN coalesce({_TRIMMED_TEXT}, '') = '' THEN 'empty_text'
            WHEN review_date IS NULL THEN 'invalid_time'
            WHEN NOT {VALID_RATING} THEN 'invalid_rating'
            WHEN bank_id IS NULL THEN 'unknown_app' END"""
        with_date = with_column_evaluated_once(
            with_bank, "review_date", utc_date(parse_time("review_time"))
        )
        return with_date.withColumn("reason", F.expr(reason_expr))


def with_polarity(
    reviews: DataFrame, neutral_below: float = NEUTRAL_THRESHOLD
) -> DataFrame:
    """Derive ``sentiment_label`` and a signed ``sentiment_polarity`` from the model's binary prediction.

    Both are null when the model label is unknown or the score is missing.
    """
    label = col("model_label")
    sign = when(label.rlike(r"(?i)^positive\z"), 1).when(
        label.rlike(r"(?i)^negative\z"), -1
    )
    thresholded_sign = sign * (finite_or_null("sentiment_score") >= neutral_below).cast(
        "int"
    )
    sentiment_cols = {
        "sentiment_label": F.expr(
            "get(array('negative', 'neutral', 'positive'), _leaning + 1)"
        ),
        "sentiment_polarity": F.expr(
            "if(_leaning = 0, 0D, _leaning * sentiment_score)"
        ),
    }
    return (
        reviews.withColumn("_leaning", thresholded_sign)
        .withColumns(sentiment_cols)
        .drop("_leaning")
    )


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: str,
    compare_cols: Sequence[str],
    timestamp_col: str,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` and record each row's ``merge_action``. Keys must be unique in each table.

    A new key is ``inserted`` and a key missing from ``incoming`` is ``kept``. A row that matches on
    ``compare_cols`` is ``unchanged``; one that differs is ``updated`` if its ``timestamp_col`` is later than the
    stored ``updated_at``, and ``stale`` otherwise. ``carried`` columns are not compared and take the incoming
    values only on insert or update. The merge is idempotent.
    """
    value_cols = [*compare_cols, *carried]
    old = stored.select(
        key, struct(*value_cols, "created_at", "updated_at").alias("old")
    )
    new = incoming.select(
        key, struct(*value_cols, col(timestamp_col).alias("seen_at")).alias("new")
    )
    is_unchanged = " AND ".join(f"old.{name} <=> new.{name}" for name in compare_cols)
    action_expr = f"""CASE WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL THEN 'kept'
        WHEN {is_unchanged} THEN 'unchanged'
        WHEN new.seen_at > old.updated_at THEN 'updated'
        ELSE 'stale' END"""
    use_incoming = "merge_action IN ('inserted', 'updated')"
    return (
        old.join(new, key, "full")
        .withColumn("merge_action", F.expr(action_expr))
        .selectExpr(
            key,
            *[
                f"if({use_incoming}, new.{name}, old.{name}) AS {name}"
                for name in value_cols
            ],
            "coalesce(old.created_at, new.seen_at) AS created_at",
            f"if({use_incoming}, new.seen_at, old.updated_at) AS updated_at",
            "merge_action",
        )
    )


def integrity_report(
    banks: DataFrame, stored: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return one row per uniqueness, referential integrity and rating check, with row and violation counts."""
    checks = [
        _check_uniqueness(banks, name, f"{name}_unique")
        for name in ("bank_id", "bank_name", "app_id")
    ]
    for prefix, reviews, bank_key in (
        ("stored", stored, "bank_id"),
        ("incoming", incoming, "app_id"),
    ):
        checks.append(_check_uniqueness(reviews, "review_id", f"{prefix}_id_unique"))
        checks.append(_check_banks_and_ratings(reviews, banks, bank_key, prefix))
    return reduce(DataFrame.union, checks).selectExpr("*", "violations = 0 AS passed")


def _check_uniqueness(df: DataFrame, column: str, check_name: str) -> DataFrame:
    counts = df.groupBy(column).agg(count("*").alias("copies"))
    return counts.selectExpr(
        f"'{check_name}' AS check_name",
        "coalesce(sum(copies), 0) AS checked_rows",
        "coalesce(sum(copies - 1), 0) AS violations",
    )


def _check_banks_and_ratings(
    reviews: DataFrame, banks: DataFrame, bank_key: str, prefix: str
) -> DataFrame:
    count_exprs = {"reviews": "count(*)", "unrated": f"count_if(NOT {VALID_RATING})"}
    known_banks = banks.select(bank_key, lit(True).alias("known")).distinct()
    sum_exprs = {
        "checked": "reviews",
        "orphans": "if(known, 0, reviews)",
        "unrated": "unrated",
    }
    return (
        reviews.groupBy(bank_key)
        .agg(*to_aliased_columns(count_exprs))
        .join(known_banks, bank_key, "left")
        .agg(
            *to_aliased_columns(
                {name: f"coalesce(sum({expr}), 0)" for name, expr in sum_exprs.items()}
            )
        )
        .selectExpr(
            f"stack(2, '{prefix}_bank_known', checked, orphans, '{prefix}_rating_valid', checked, unrated)"
        )
    )
