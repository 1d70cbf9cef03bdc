"""Streaming jobs that maintain review tables and handle out-of-order review versions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.columns import to_aliased_columns
from ledgerlens.ml.sentiment import SentimentModel
from ledgerlens.operators.joins import latest_per_key, sum_per_key
from ledgerlens.operators.review_reports import SENTIMENTS
from ledgerlens.operators.reviews import ReviewValidator, with_polarity
from ledgerlens.schema import RAW_REVIEW_SCHEMA, REVIEW_CONTENT
from ledgerlens.session import run_in_parallel
from ledgerlens.sources.increments import IncrementalTable
from ledgerlens.sources.scratch import materialize
from ledgerlens.streaming.runner import start_micro_batch_query

_BANK_MONTH_KEYS = ["bank_id", "month_start"]
_REVIEWS_SCHEMA = "review_id string, bank_id bigint, review_text string, rating int, review_date date, review_source string"
_REVIEW_SENTIMENT_SCHEMA = (
    "review_id string, collected_at timestamp, "
    "verdict struct<bank_id bigint, month_start date, sentiment_label string, polarity decimal(18, 17)>"
)
_MONTHLY_SENTIMENT_SCHEMA = (
    "bank_id bigint, month_start date, reviews bigint, "
    "positive_reviews bigint, neutral_reviews bigint, negative_reviews bigint, polarity decimal(38, 17)"
)


class LiveReviews:
    """Upsert the latest version of each review and quarantine invalid rows."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        # On equal timestamps, a row from the initial load takes precedence over a streamed row.
        get_latest_records = partial(
            latest_per_key, keys=["review_id"], order=struct("version_at", "is_initial")
        )
        self._reviews = IncrementalTable(
            spark,
            f"{output}/reviews",
            _REVIEWS_SCHEMA,
            ["review_id"],
            get_latest_records,
        )
        self._quarantine = IncrementalTable(
            spark, f"{output}/quarantine", f"{RAW_REVIEW_SCHEMA}, reason string"
        )

    def start(
        self,
        raw_df: DataFrame,
        banks_df: DataFrame,
        initial_df: DataFrame | None = None,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query. If given, the existing reviews in ``initial_df`` seed the table on the first start only."""
        if initial_df is not None:
            self._reviews.add(
                "initial",
                _select_review_versions(initial_df, "updated_at", is_initial=True),
            )
        return start_micro_batch_query(
            raw_df,
            partial(self.apply, screen=ReviewValidator(banks_df)),
            self._output,
            trigger_interval,
        )

    def apply(self, batch_id: str, raw_df: DataFrame, screen: ReviewValidator) -> None:
        run_in_parallel(
            raw_df.sparkSession,
            [
                partial(
                    self._reviews.add,
                    batch_id,
                    _select_review_versions(
                        screen.clean(raw_df), "collected_at", is_initial=False
                    ),
                ),
                partial(self._quarantine.add, batch_id, screen.rejected(raw_df)),
            ],
        )

    def read(self) -> DataFrame:
        return self._reviews.read().select("review_id", *REVIEW_CONTENT)

    def quarantined(self) -> DataFrame:
        return self._quarantine.read()


def _select_review_versions(
    reviews_df: DataFrame, timestamp_column: str, is_initial: bool
) -> DataFrame:
    return reviews_df.selectExpr(
        "review_id",
        *REVIEW_CONTENT,
        f"{timestamp_column} AS version_at",
        f"{is_initial} AS is_initial",
    )


class LiveSentiment:
    """Aggregate sentiment by bank and month, counting only the latest version of each review.

    Each batch stores its new sentiment results together with the results they replace. The monthly
    aggregates add the new values and retract the old ones, so they never need a full recomputation.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        get_latest_records = partial(
            latest_per_key, keys=["review_id"], order="collected_at"
        )
        self._verdicts = IncrementalTable(
            spark,
            f"{output}/verdicts",
            _REVIEW_SENTIMENT_SCHEMA,
            ["review_id"],
            get_latest_records,
        )
        self._months = IncrementalTable(
            spark,
            f"{output}/months",
            _MONTHLY_SENTIMENT_SCHEMA,
            _BANK_MONTH_KEYS,
            partial(sum_per_key, keys=_BANK_MONTH_KEYS),
        )

    def start(
        self,
        raw_df: DataFrame,
        banks_df: DataFrame,
        model: SentimentModel,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        return start_micro_batch_query(
            raw_df,
            partial(self.apply, screen=ReviewValidator(banks_df), model=model),
            self._output,
            trigger_interval,
        )

    def apply(
        self,
        batch_id: str,
        raw_df: DataFrame,
        screen: ReviewValidator,
        model: SentimentModel,
    ) -> None:
        # Store polarity as a decimal so that retractions introduce no floating-point error.
        sentiment_expr = """struct(bank_id, trunc(review_date, 'month') AS month_start, sentiment_label,
            cast(sentiment_polarity AS decimal(18, 17)) AS polarity)"""
        incoming_df = with_polarity(model.classify(screen.clean(raw_df))).selectExpr(
            "review_id", "collected_at", f"{sentiment_expr} AS verdict"
        )
        self._verdicts.add(batch_id, self._superseding(materialize(incoming_df)))
        changes_df = (
            self._verdicts.increment(batch_id)
            .selectExpr("stack(2, 1, verdict, -1, replaced) AS (sign, verdict)")
            .filter("verdict IS NOT NULL")
            .select("sign", "verdict.*")
        )
        agg_exprs = {
            "reviews": "sum(sign)",
            **{
                f"{label}_reviews": f"sum(if(sentiment_label = '{label}', sign, 0))"
                for label in SENTIMENTS
            },
            "polarity": "cast(sum(if(sign = 1, polarity, -polarity)) AS decimal(38, 17))",
        }
        self._months.add(
            batch_id,
            changes_df.groupBy(_BANK_MONTH_KEYS).agg(*to_aliased_columns(agg_exprs)),
        )

    def read(self) -> DataFrame:
        monthly_df = self._months.read().filter("reviews > 0")
        return monthly_df.withColumn(
            "mean_polarity", expr("double(polarity) / reviews")
        ).drop("polarity")

    def _superseding(self, incoming_df: DataFrame) -> DataFrame:
        """Return the rows that are new or newer than the stored version, with any previous result in ``replaced``."""
        existing_df = self._verdicts.matching(incoming_df).selectExpr(
            "review_id", "struct(collected_at, verdict) AS earlier"
        )
        return (
            incoming_df.join(existing_df, "review_id", "left")
            .groupBy(*incoming_df.columns)
            .agg(F.max("earlier").alias("earlier"))
            .filter("earlier IS NULL OR earlier.collected_at < collected_at")
            .selectExpr(*incoming_df.columns, "earlier.verdict AS replaced")
        )
