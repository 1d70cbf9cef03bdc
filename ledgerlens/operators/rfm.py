"""Recency, frequency and monetary value (RFM) metrics, and the proxy risk label derived from them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, collect_list, desc, lead, lit, trunc

from ledgerlens.functions.columns import to_aliased_columns
from ledgerlens.operators.transactions import valid_payments
from ledgerlens.schema import CUSTOMER, TARGET
from ledgerlens.sources.scratch import materialize

SCALED_COLUMNS = {
    "recency": "recency_scaled",
    "frequency": "frequency_scaled",
    "monetary_value": "monetary_scaled",
}
CLUSTER_FEATURES = tuple(SCALED_COLUMNS.values())

_ACTIVITY_AGGREGATES = {
    "last_date": "max(transaction_date)",
    "frequency": "count(transaction_id)",
    "monetary_value": "coalesce(sum(transaction_value), 0D)",
}


def rfm_metrics(payments: DataFrame, snapshot_date: date | None = None) -> DataFrame:
    """Compute RFM per customer from payments before ``snapshot_date`` (default: the day after the latest payment)."""
    valid_df = valid_payments(payments)
    if snapshot_date:
        valid_df = valid_df.filter(col("transaction_date") < lit(snapshot_date))
    activity = materialize(
        valid_df.groupBy(CUSTOMER).agg(*to_aliased_columns(_ACTIVITY_AGGREGATES))
    )
    return with_recency(activity, snapshot_date).select(
        CUSTOMER, "snapshot_date", *SCALED_COLUMNS
    )


def with_recency(activity: DataFrame, snapshot_date: date | None = None) -> DataFrame:
    """Add ``snapshot_date`` and ``recency``, the number of days since each customer's ``last_date``."""
    as_of_date = (
        snapshot_date
        or activity.selectExpr("string(date_add(max(last_date), 1))").first()[0]
    )
    return activity.withColumn(
        "snapshot_date", lit(as_of_date).cast("date")
    ).selectExpr("*", "bigint(datediff(snapshot_date, last_date)) AS recency")


def with_scaled_rfm(rfm: DataFrame) -> DataFrame:
    """Add z-scores of the log-transformed RFM measures. The log keeps large accounts from dominating."""
    log_exprs = {
        scaled_col: f"ln(1D + greatest({measure}, 0))"
        for measure, scaled_col in SCALED_COLUMNS.items()
    }
    stats = rfm.agg(
        *to_aliased_columns(
            {
                name: f"struct(avg({expr}), stddev_pop({expr}), min({expr}) < max({expr}))"
                for name, expr in log_exprs.items()
            }
        )
    ).first()
    return rfm.withColumns(
        {
            name: (
                (F.expr(log_exprs[name]) - mean) / stddev if has_variance else lit(0.0)
            )
            for name, (mean, stddev, has_variance) in stats.asDict().items()
        }
    )


def describe_clusters(clustered: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each cluster's size, within-cluster sum of squares and mean disengagement score."""
    agg_exprs = {
        "customers": "count(*)",
        "within_squares": f"count(*) * ({' + '.join(f'var_pop({name})' for name in CLUSTER_FEATURES)})",
        "disengagement": "avg(recency_scaled - frequency_scaled - monetary_scaled)",
    }
    return clustered.groupBy(*by, "rfm_cluster").agg(*to_aliased_columns(agg_exprs))


def with_proxy_label(clustered: DataFrame) -> DataFrame:
    """Label the least engaged cluster (long inactivity, low frequency and low monetary value) as high risk."""
    high_risk_cluster = (
        describe_clusters(clustered)
        .orderBy(desc("disengagement"), "rfm_cluster")
        .first()
    )
    is_high_risk = col("rfm_cluster") == (
        high_risk_cluster.rfm_cluster if high_risk_cluster else 0
    )
    return clustered.withColumn(TARGET, is_high_risk.cast("int"))


def describe_segments(labelled: DataFrame) -> DataFrame:
    """Return the size and unscaled RFM means of each cluster from ``with_proxy_label``, to help interpret the label."""
    agg_exprs = {
        "customers": "count(*)",
        **{f"mean_{measure}": f"avg({measure})" for measure in SCALED_COLUMNS},
    }
    return labelled.groupBy("rfm_cluster", TARGET).agg(*to_aliased_columns(agg_exprs))


def compare_cluster_counts(assignments: DataFrame) -> DataFrame:
    """Report the within-cluster sum of squares, cluster sizes and high-risk customer count per ``cluster_count``."""
    agg_exprs = {
        "customers": "sum(customers)",
        "within_squares": "sum(within_squares)",
        "smallest_cluster": "min(customers)",
        "largest_cluster": "max(customers)",
        "high_risk_customers": "max_by(customers, struct(disengagement, -rfm_cluster))",
    }
    return (
        describe_clusters(assignments, ["cluster_count"])
        .groupBy("cluster_count")
        .agg(*to_aliased_columns(agg_exprs))
    )


def rfm_snapshots(payments: DataFrame) -> DataFrame:
    """Compute each customer's point-in-time RFM at every month-end snapshot since their first payment."""
    running_window = f"OVER (PARTITION BY {CUSTOMER} ORDER BY month)"
    monthly = (
        valid_payments(payments)
        .groupBy(CUSTOMER, trunc("transaction_date", "month").alias("month"))
        .agg(*to_aliased_columns(_ACTIVITY_AGGREGATES))
        .withColumns(
            {
                name: F.expr(f"sum({name}) {running_window}")
                for name in ("frequency", "monetary_value")
            }
        )
    )
    return forward_fill_snapshots(monthly).selectExpr(
        CUSTOMER,
        "snapshot_date",
        "bigint(datediff(snapshot_date, last_date)) AS recency",
        "frequency",
        "monetary_value",
    )


def forward_fill_snapshots(monthly: DataFrame) -> DataFrame:
    """Forward-fill each customer's monthly rows across inactive months, one row per ``snapshot_date``.

    A snapshot is taken on the first day after each month with a payment from any customer, so the number of
    snapshots is bounded by the number of calendar months.
    """
    next_month = lead("month").over(Window.partitionBy(CUSTOMER).orderBy("month"))
    intervals = materialize(monthly.withColumn("next_month", next_month))
    months = intervals.select("month").distinct().agg(collect_list("month")).scalar()
    months_in_interval = (
        "filter(months, m -> m >= month AND (next_month IS NULL OR m < next_month))"
    )
    return (
        intervals.withColumn("months", months)
        .withColumn("snapshot_month", F.expr(f"explode({months_in_interval})"))
        .select(
            *monthly.drop("month").columns,
            add_months("snapshot_month", 1).alias("snapshot_date"),
        )
    )
