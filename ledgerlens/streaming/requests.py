"""Streaming jobs that score requests and track scoring metrics.

Each micro-batch is scored as a static DataFrame, so skew handling still applies to weight-of-evidence joins.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.columns import to_aliased_columns
from ledgerlens.ml.models import RiskModel
from ledgerlens.ml.scoring import answer_requests, to_log_records
from ledgerlens.operators.joins import sum_per_key
from ledgerlens.schema import DECISION_SCHEMA, REQUEST_SCHEMA, TARGET
from ledgerlens.sources.increments import IncrementalTable
from ledgerlens.streaming.runner import start_micro_batch_query

_RESPONSES_SCHEMA = (
    f"{REQUEST_SCHEMA}, accepted boolean, violations array<struct<field_name string, problem string>>, "
    f"customer_id string, {DECISION_SCHEMA}, threshold double, model_name string, status string"
)
_HOURLY_METRICS_SCHEMA = "hour_start timestamp, requests bigint, rejected bigint, high_risk bigint, probabilities double"


class LiveScoring:
    """Score requests and log each response exactly once across restarts, using the batch job's schema.

    A request is any row with a ``request_body``, such as a line of a JSON Lines file. Other columns are passed through.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self._answers = IncrementalTable(spark, f"{output}/answers", _RESPONSES_SCHEMA)

    def start(
        self,
        requests_df: DataFrame,
        model: RiskModel,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        return start_micro_batch_query(
            requests_df,
            partial(self.apply, model=model),
            self._output,
            trigger_interval,
        )

    def apply(self, batch_id: str, requests_df: DataFrame, model: RiskModel) -> None:
        self._answers.add(batch_id, to_log_records(answer_requests(requests_df, model)))

    def read(self) -> DataFrame:
        return self._answers.read()


class ScoringMonitor:
    """Track request, rejection and high-risk counts per UTC hour. Late requests count in their ``received_at`` hour."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        hour_keys = ["hour_start"]
        self._hours = IncrementalTable(
            spark,
            f"{output}/hours",
            _HOURLY_METRICS_SCHEMA,
            hour_keys,
            partial(sum_per_key, keys=hour_keys),
        )

    def start(
        self,
        requests_df: DataFrame,
        model: RiskModel,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        return start_micro_batch_query(
            requests_df,
            partial(self.apply, model=model),
            self._output,
            trigger_interval,
        )

    def apply(self, batch_id: str, requests_df: DataFrame, model: RiskModel) -> None:
        agg_exprs = {
            "requests": "count(*)",
            "rejected": "count_if(NOT accepted)",
            "high_risk": f"count_if({TARGET} = 1)",
            "probabilities": "sum(probability)",
        }
        hourly_metrics_df = (
            answer_requests(requests_df, model)
            .groupBy(window("received_at", "1 hour"))
            .agg(*to_aliased_columns(agg_exprs))
        )
        self._hours.add(
            batch_id,
            hourly_metrics_df.selectExpr("window.start AS hour_start", *agg_exprs),
        )

    def read(self) -> DataFrame:
        mean_probability = expr("try_divide(probabilities, requests - rejected)")
        return (
            self._hours.read()
            .withColumn("mean_probability", mean_probability)
            .drop("probabilities")
        )
