"""Tables updated incrementally from the payment stream.

No query uses a watermark, because late payments must always be counted. State is instead stored in
incremental tables, with each write identified by its batch ID so that replaying a batch is idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.columns import to_aliased_columns
from ledgerlens.functions.times import utc_date
from ledgerlens.ml.models import RiskModel
from ledgerlens.ml.scoring import DECISION_COLUMNS, with_decision
from ledgerlens.operators.joins import sum_per_key
from ledgerlens.operators.transactions import (
    TIME,
    as_typed,
    first_failed_check,
    with_transaction_time,
)
from ledgerlens.plans.profile_store import (
    DELIVERY_COLUMNS,
    DELIVERY_SCHEMA,
    ProfileStore,
    latest_per_customer,
)
from ledgerlens.schema import (
    CUSTOMER,
    DECISION_SCHEMA,
    PAYMENT_SCHEMA,
    TRANSACTION_COLUMNS,
)
from ledgerlens.session import run_in_parallel
from ledgerlens.sources.increments import IncrementalTable, merge_duplicate_keys
from ledgerlens.sources.scratch import materialize
from ledgerlens.streaming.runner import start_micro_batch_query

LATE_ARRIVAL_THRESHOLD = "INTERVAL 1 HOUR"

_TRANSACTIONS_SCHEMA = (
    "transaction_id string, customer_id string, product_id string, product_category string, channel_id string, "
    "provider_id string, amount double, transaction_value double, transaction_start_time timestamp, "
    "pricing_strategy int, received_at timestamp"
)
_DAILY_QUALITY_SCHEMA = "received_date date, row_count long, invalid_times long, missing_customers long, late_rows long, ids long"
_SEEN_IDS_SCHEMA = "received_date date, transaction_id string"
_SCORES_SCHEMA = f"{CUSTOMER} string, {DECISION_SCHEMA}, {DELIVERY_SCHEMA}"


class TransactionIngest:
    """Ingest valid transactions, keeping the first arrival per transaction ID, and quarantine invalid rows."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self._transactions = IncrementalTable(
            spark,
            f"{output}/transactions",
            _TRANSACTIONS_SCHEMA,
            ["transaction_id"],
            _deduplicate_transactions,
            partitioned=False,
        )
        self._quarantine = IncrementalTable(
            spark, f"{output}/quarantine", f"{PAYMENT_SCHEMA}, reason string"
        )

    def start(
        self, payments: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_micro_batch_query(
            payments, self.apply, self._output, trigger_interval
        )

    def apply(self, batch_id: str, payments: DataFrame) -> None:
        checked_df = with_transaction_time(payments).withColumn(
            "reason", first_failed_check("invalid_time", "missing_id")
        )
        valid_df = as_typed(checked_df.filter("reason IS NULL"))
        run_in_parallel(
            payments.sparkSession,
            [
                partial(
                    self._transactions.add,
                    batch_id,
                    _deduplicate_transactions(valid_df, payments),
                ),
                partial(
                    self._quarantine.add,
                    batch_id,
                    checked_df.filter("reason IS NOT NULL").drop(TIME),
                ),
            ],
        )

    def read(self) -> DataFrame:
        return self._transactions.read()

    def quarantined(self) -> DataFrame:
        return self._quarantine.read()


def _deduplicate_transactions(
    transactions: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Deduplicate by transaction ID. Nearly all IDs are unique, and their rows are not shuffled."""
    return merge_duplicate_keys(
        transactions, ["transaction_id"], _get_earliest_records, among
    )


def _get_earliest_records(transactions: DataFrame) -> DataFrame:
    """Return the earliest received record for each transaction ID.

    Ties are broken by the smallest remaining column values, so the result is independent of batch boundaries.
    """
    non_key_columns = TRANSACTION_COLUMNS[1:]
    earliest_df = transactions.groupBy("transaction_id").agg(
        F.min(struct("received_at", *non_key_columns)).alias("first")
    )
    return earliest_df.selectExpr(
        "transaction_id",
        *[f"first.{name}" for name in (*non_key_columns, "received_at")],
    )


class FeedQuality:
    """Track the loader's data quality checks per UTC arrival date."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        date_keys = ["received_date"]
        self._days = IncrementalTable(
            spark,
            f"{output}/days",
            _DAILY_QUALITY_SCHEMA,
            date_keys,
            partial(sum_per_key, keys=date_keys),
        )
        self._seen = IncrementalTable(
            spark,
            f"{output}/seen_ids",
            _SEEN_IDS_SCHEMA,
            [*date_keys, "transaction_id"],
        )

    def start(
        self, payments: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_micro_batch_query(
            payments, self.apply, self._output, trigger_interval
        )

    def apply(self, batch_id: str, payments: DataFrame) -> None:
        dated_df = payments.withColumn("received_date", utc_date("received_at"))
        self._seen.add(
            batch_id,
            self._unseen(
                materialize(
                    dated_df.select("received_date", "transaction_id").distinct()
                )
            ),
        )
        new_ids = self._seen.increment(batch_id)
        count_exprs = {
            "row_count": "count(*)",
            "invalid_times": f"count_if({TIME} IS NULL)",
            "missing_customers": f"count_if({CUSTOMER} IS NULL)",
            "late_rows": f"count_if(received_at > {TIME} + {LATE_ARRIVAL_THRESHOLD})",
        }
        batch_metrics = (
            with_transaction_time(dated_df)
            .groupBy("received_date")
            .agg(*to_aliased_columns(count_exprs))
            .unionByName(
                new_ids.groupBy("received_date").agg(count("*").alias("ids")),
                allowMissingColumns=True,
            )
        )
        self._days.add(batch_id, batch_metrics)

    def read(self) -> DataFrame:
        return self._days.read().selectExpr(
            "received_date",
            "row_count",
            "invalid_times",
            "missing_customers",
            "row_count - ids AS surplus_ids",
            "late_rows",
            "invalid_times = 0 AND row_count = ids AS passed",
        )

    def _unseen(self, ids: DataFrame) -> DataFrame:
        """Return IDs not yet seen on their arrival date. Stored IDs from earlier dates are pruned at the scan."""
        min_date = ids.agg(F.min("received_date")).first()[0]
        seen_ids = self._seen.matching(ids).filter(
            col("received_date") >= lit(min_date).cast("date")
        )
        return ids.subtract(seen_ids)


class LiveProfiles:
    """Maintain a full profile for each customer from the payment stream."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self._store = ProfileStore(spark, output)

    def start(
        self, payments: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_micro_batch_query(
            payments, self._store.apply, self._output, trigger_interval
        )

    def read(self) -> DataFrame:
        return self._store.read().drop(*DELIVERY_COLUMNS)


class LiveRisk:
    """Recompute a customer's risk score from their full history whenever they make a payment."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self._store = ProfileStore(spark, output)
        self._scores = IncrementalTable(
            spark,
            f"{output}/scores",
            _SCORES_SCHEMA,
            [CUSTOMER],
            latest_per_customer,
            partitioned=False,
        )

    def start(
        self, payments: DataFrame, model: RiskModel, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_micro_batch_query(
            payments, partial(self.apply, model=model), self._output, trigger_interval
        )

    def apply(self, batch_id: str, payments: DataFrame, model: RiskModel) -> None:
        self._store.apply(batch_id, payments)
        scores = with_decision(self._store.changed_by(batch_id), model)
        self._scores.add(
            batch_id, scores.select(CUSTOMER, *DECISION_COLUMNS, *DELIVERY_COLUMNS)
        )

    def read(self) -> DataFrame:
        return self._scores.read().drop("deliveries")
