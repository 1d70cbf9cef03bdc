"""Approximate distinct counts from fixed-size HyperLogLog sketches, for feeds too large for an exact daily audit."""

from pyspark.sql import DataFrame

from ledgerlens.functions.columns import to_aliased_columns
from ledgerlens.functions.times import utc_month
from ledgerlens.operators.transactions import valid_payments
from ledgerlens.schema import CUSTOMER

# 2^14 registers give a standard error of 0.8%; low-cardinality sketches keep a compact list representation.
_REGISTER_BITS = 14


def _distinct_sketch(column: str) -> str:
    # Hash the values first, because the sketch ignores empty strings.
    return f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_REGISTER_BITS})"


def _estimate_cardinality(sketch: str) -> str:
    # Union the sketch with itself: an unmerged sketch's estimate depends on input order, but a merged one's does not.
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"


def customer_variety(payments: DataFrame) -> DataFrame:
    """Return each customer's exact transaction count and approximate distinct counts of products and active days."""
    agg_exprs = {
        "transaction_count": "count(transaction_id)",
        "unique_products": _estimate_cardinality(_distinct_sketch("product_id")),
        "active_days": _estimate_cardinality(_distinct_sketch("transaction_date")),
    }
    return (
        valid_payments(payments).groupBy(CUSTOMER).agg(*to_aliased_columns(agg_exprs))
    )


def monthly_audit(payments: DataFrame) -> DataFrame:
    """Count rows and estimate distinct customers, transaction IDs and cumulative customers per arrival month."""
    agg_exprs = {
        "row_count": "count(*)",
        "customer_sketch": _distinct_sketch(CUSTOMER),
        "transaction_ids": _estimate_cardinality(_distinct_sketch("transaction_id")),
    }
    monthly_stats = payments.groupBy(utc_month("received_at").alias("month_start")).agg(
        *to_aliased_columns(agg_exprs)
    )
    # The unpartitioned window only processes one sketch per month, not individual payments.
    running_sketch_expr = (
        "hll_union_agg(customer_sketch) OVER (ORDER BY month_start) AS sketch_to_date"
    )
    return monthly_stats.selectExpr("*", running_sketch_expr).selectExpr(
        "month_start",
        "row_count",
        f"{_estimate_cardinality('customer_sketch')} AS customers",
        "transaction_ids",
        f"{_estimate_cardinality('sketch_to_date')} AS customers_to_date",
    )
