"""Build one behavioural profile per customer.

A profile is derived from two summaries, both partially aggregated before the shuffle:

* *totals*: a fixed-size row of counts, sums, minimums and maximums per customer;
* *tallies*: value counts per customer and attribute, for exact distinct counts and dominant (most frequent) values.

No task collects a customer's payments or products in memory, even for skewed accounts. Both summaries are
mergeable, so incremental, streaming and month-end profiles do not need to rescan earlier payments.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, shiftright, trunc, xxhash64

from ledgerlens.functions.columns import to_aliased_columns
from ledgerlens.operators.transactions import require_valid_times, valid_payments
from ledgerlens.schema import CUSTOMER

# Attributes with value counts. The ``attribute`` column stores an index into this tuple.
ATTRIBUTES = (
    "product_category",
    "channel_id",
    "provider_id",
    "pricing_strategy",
    "product_id",
    "transaction_date",
)
# Attributes stored as numbers, so that 2 sorts before 10.
_NUMERIC_CASTS = {
    "pricing_strategy": "int(pricing_strategy)",
    "transaction_date": "unix_date(transaction_date)",
}
_DISTINCT_COUNT_FEATURES = {
    "unique_products": "product_id",
    "unique_product_categories": "product_category",
    "unique_channels": "channel_id",
    "unique_providers": "provider_id",
    "active_days": "transaction_date",
}
_DOMINANT_FEATURES = {
    "dominant_product_category": "product_category",
    "dominant_channel": "channel_id",
    "dominant_provider": "provider_id",
    "dominant_pricing_strategy": "pricing_strategy",
}
_MEASURES = ("amount", "transaction_value")
_HAS_VALUE = "number IS NOT NULL OR text IS NOT NULL"

# Maps each total to (aggregate expression over payments, function that merges partial totals).
_AGGREGATES = {
    "payments": ("count(*)", "sum"),
    "transaction_count": ("count(transaction_id)", "sum"),
    "debits": ("sum(is_debit)", "sum"),
    "weekend_payments": ("sum(is_weekend)", "sum"),
    "night_payments": ("sum(is_night)", "sum"),
    "hours": ("sum(transaction_hour)", "sum"),
    "first_transaction": ("min(transaction_time)", "min"),
    "last_transaction": ("max(transaction_time)", "max"),
    **{
        f"{measure}_{agg_func}": (f"{agg_func}({measure})", merge_func)
        for measure in _MEASURES
        for agg_func, merge_func in (
            ("count", "sum"),
            ("sum", "sum"),
            ("min", "min"),
            ("max", "max"),
        )
    },
}


def customer_profiles(payments: DataFrame, strict: bool = False) -> DataFrame:
    """Compute the 28 features per customer from payments with a valid timestamp, without deduplicating.

    With ``strict``, an invalid timestamp raises an error instead of being skipped.
    """
    if strict:
        require_valid_times(payments)
    valid_df = valid_payments(payments)
    return profiles_from(payment_totals(valid_df), value_counts(valid_df))


def payment_totals(
    valid_df: DataFrame, by: Sequence[str] = (), **extra: str
) -> DataFrame:
    """Aggregate valid payments into totals per customer and ``by``, with any ``extra`` SQL aggregates."""
    total_exprs = {name: agg_expr for name, (agg_expr, _) in _AGGREGATES.items()}
    sum_squares_exprs = {
        f"{measure}_squares": f"var_pop({measure}) * count({measure})"
        for measure in _MEASURES
    }
    return valid_df.groupBy(CUSTOMER, *by).agg(
        *to_aliased_columns({**total_exprs, **sum_squares_exprs, **extra})
    )


def value_counts(
    valid_df: DataFrame, by: Sequence[str] = (), attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Count valid payments per customer, ``by``, attribute and value.

    Each value is stored in ``number`` or ``text``; both are null for a null value.
    """
    unpivoted = ", ".join(
        f"""named_struct('attribute', {ATTRIBUTES.index(name)}, 'number', int({_NUMERIC_CASTS.get(name, "NULL")}),
            'text', string({"NULL" if name in _NUMERIC_CASTS else name}))"""
        for name in attributes
    )
    unpivoted = valid_df.selectExpr(CUSTOMER, *by, f"inline(array({unpivoted}))")
    return unpivoted.groupBy(unpivoted.columns).agg(count("*").alias("uses"))


def merge_totals(totals: DataFrame, **extra: str) -> DataFrame:
    """Merge each customer's partial totals; ``extra`` holds SQL aggregates for additional columns."""
    # IDs often share a prefix, so the window sorts by their hash first.
    totals = totals.repartition(CUSTOMER).withColumn("_hash", xxhash64(CUSTOMER))
    origins = [
        f"min({m}_min) OVER (PARTITION BY _hash, {CUSTOMER}) AS {m}_origin"
        for m in _MEASURES
    ]
    return (
        totals.selectExpr("*", *origins)
        .groupBy(CUSTOMER)
        .agg(*to_aliased_columns({**_merge_totals_exprs(), **extra}))
    )


def merge_tallies(tallies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial value counts per customer and ``by``."""
    return tallies.groupBy(CUSTOMER, *by, "attribute", "number", "text").agg(
        F.sum("uses").alias("uses")
    )


def profiles_from(
    totals: DataFrame,
    tallies: DataFrame,
    extra_cols: Sequence[str] = (),
    merged: bool = True,
) -> DataFrame:
    """Build profiles for the customers in fully merged ``totals``, appending ``extra_cols`` from ``totals``.

    Pass ``merged=False`` when ``tallies`` holds stored partial value counts, such as those of several batches.
    """
    value_stats = (
        _aggregate_value_counts(tallies.withColumn("is_new", lit(True)), [CUSTOMER])
        if merged
        else _aggregate_partial_value_counts(tallies)
    )
    return _select_features(totals.join(value_stats, CUSTOMER), extra_cols)


def monthly_profiles(payments: DataFrame) -> DataFrame:
    """Compute each customer's cumulative profile at the end of every ``month`` in which they made a payment.

    The summaries are accumulated with windows over one row per month, so the cost is linear rather than
    quadratic in the number of months.
    """
    valid_df = valid_payments(payments).withColumn(
        "month", trunc("transaction_date", "month")
    )
    running_window = f"OVER (PARTITION BY {CUSTOMER} ORDER BY month)"

    origins = [
        f"first({m}_min, true) {running_window} AS {m}_origin" for m in _MEASURES
    ]
    totals = payment_totals(valid_df, ["month"]).selectExpr("*", *origins)
    totals = totals.select(
        CUSTOMER, "month", *to_aliased_columns(_merge_totals_exprs(running_window))
    )

    # Running counts never decrease, so the dominant value to date has the highest running count of any month so far.
    running_count = F.sum("uses").over(
        Window.partitionBy(CUSTOMER, "attribute", "number", "text").orderBy("month")
    )
    tallies = value_counts(valid_df, ["month"]).withColumns(
        {"uses": running_count, "is_new": running_count == col("uses")}
    )
    value_stats = _aggregate_value_counts(tallies, [CUSTOMER, "month"]).selectExpr(
        CUSTOMER,
        "month",
        *[
            f"sum({name}) {running_window} AS {name}"
            for name in _DISTINCT_COUNT_FEATURES
        ],
        *[f"min({name}) {running_window} AS {name}" for name in _DOMINANT_FEATURES],
    )
    return _select_features(totals.join(value_stats, [CUSTOMER, "month"]), ["month"])


def dominant_values(payments: DataFrame) -> DataFrame:
    """Return each customer's mode for the four categorical columns, with frequency, non-null and tie counts."""
    columns = list(_DOMINANT_FEATURES.values())
    tallies = value_counts(valid_payments(payments), attributes=columns)
    frequency_groups = (
        tallies.withColumn("uses", expr("if(number IS NULL AND text IS NULL, 0, uses)"))
        .groupBy(CUSTOMER, "attribute", "uses")
        .agg(
            *to_aliased_columns(
                {
                    "tied": "count_if(uses > 0)",
                    "smallest": "coalesce(min(text), string(min(number)))",
                }
            )
        )
    )
    agg_exprs = {
        "dominant_value": "coalesce(max_by(smallest, uses), 'missing')",
        "value_rows": "max(uses)",
        "filled_rows": "sum(uses * tied)",
        "tied_values": "max_by(tied, uses)",
    }
    column_name = lit(list(ATTRIBUTES))[col("attribute")].alias("column_name")
    return (
        frequency_groups.groupBy(CUSTOMER, "attribute")
        .agg(*to_aliased_columns(agg_exprs))
        .select(CUSTOMER, column_name, *agg_exprs)
    )


def audit_profiles(payments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return a one-row report that reconciles a profile table with its source payments."""
    null_count_expr = " + ".join(f"int(`{name}` IS NULL)" for name in profiles.columns)
    combined = payments.selectExpr(
        CUSTOMER, "1 AS paid", "0 AS profiled", "0 AS gaps"
    ).union(profiles.selectExpr(CUSTOMER, "0", "1", null_count_expr))
    per_customer = combined.groupBy(CUSTOMER).agg(
        *to_aliased_columns({name: f"sum({name})" for name in combined.columns[1:]})
    )
    customer_count_expr = f"count_if({CUSTOMER} IS NOT NULL AND paid > 0)"
    profile_count_expr = "coalesce(sum(profiled), 0)"
    agg_exprs = {
        "transaction_rows": "coalesce(sum(paid), 0)",
        "unique_customers": customer_count_expr,
        "feature_rows": profile_count_expr,
        "feature_count": str(len(profiles.columns) - 1),
        "duplicate_customer_ids": f"{profile_count_expr} - count_if(profiled > 0)",
        "missing_values": "coalesce(sum(gaps), 0)",
        "coverage_passed": f"{profile_count_expr} = {customer_count_expr}",
    }
    return per_customer.agg(*to_aliased_columns(agg_exprs))


def _merge_totals_exprs(over: str = "") -> dict[str, str]:
    """Build SQL that merges partial totals, as group aggregates or, given an OVER clause, running aggregates.

    Squared deviations are shifted to a common origin near the data before summing, because raw sums of
    squares suffer catastrophic cancellation when the deviation is small relative to the mean.
    """
    merge_exprs = {
        name: f"{merge_func}({name}) {over}"
        for name, (_, merge_func) in _AGGREGATES.items()
    }
    for measure in _MEASURES:
        count_col = f"{measure}_count"
        offset = f"(try_divide({measure}_sum, {count_col}) - {measure}_origin)"
        merge_exprs[
            f"{measure}_squares"
        ] = f"""greatest(0D,
            sum({measure}_squares + {count_col} * {offset} * {offset}) {over}
            - try_divide(pow(sum({count_col} * {offset}) {over}, 2), sum({count_col}) {over}))"""
    return merge_exprs


def _aggregate_value_counts(tallies: DataFrame, keys: list[str]) -> DataFrame:
    """Count the values flagged ``is_new`` and select the most frequent ones, breaking ties by smallest value."""
    distinct_exprs = {
        name: f"count_if(is_new AND attribute = {ATTRIBUTES.index(attribute)})"
        for name, attribute in _DISTINCT_COUNT_FEATURES.items()
    }
    dominant_exprs = {
        name: f"min(struct(-uses AS lead, number, text)) FILTER (WHERE attribute = {ATTRIBUTES.index(attribute)})"
        for name, attribute in _DOMINANT_FEATURES.items()
    }
    non_null_counts = tallies.filter(_HAS_VALUE)
    return non_null_counts.groupBy(keys).agg(
        *to_aliased_columns({**distinct_exprs, **dominant_exprs})
    )


def _aggregate_partial_value_counts(tallies: DataFrame) -> DataFrame:
    """Compute ``_aggregate_value_counts`` per customer from partial value counts, scanning them twice.

    Selecting a dominant string requires a sort. Most rows are for products and days, which only need distinct
    counts, so they use hash aggregation alone: a bitmap with one bit per value and 64 consecutive days per row.
    """
    count_only_features = {
        name: ATTRIBUTES.index(attribute)
        for name, attribute in _DISTINCT_COUNT_FEATURES.items()
        if attribute not in _DOMINANT_FEATURES.values()
    }
    is_count_only = col("attribute").isin(*count_only_features.values())
    distinct_exprs = {
        name: f"sum(if(attribute = {index}, bit_count(seen), 0))"
        for name, index in count_only_features.items()
    }
    distinct_counts = (
        tallies.filter(is_count_only & expr(_HAS_VALUE))
        .groupBy(CUSTOMER, "attribute", shiftright("number", 6), "text")
        .agg(expr("bit_or(shiftleft(1L, coalesce(number, 0) & 63)) AS seen"))
        .groupBy(CUSTOMER)
        .agg(*to_aliased_columns(distinct_exprs))
    )
    # The merge and the dominant-value aggregation share one shuffle. IDs often share a prefix, so sort by hash first.
    categorical_counts = (
        tallies.filter(~is_count_only)
        .withColumn("_hash", xxhash64(CUSTOMER))
        .repartition("_hash")
    )
    categorical_counts = merge_tallies(categorical_counts, ["_hash"]).withColumn(
        "is_new", lit(True)
    )
    categorical_stats = _aggregate_value_counts(
        categorical_counts, ["_hash", CUSTOMER]
    ).drop("_hash", *count_only_features)
    return distinct_counts.join(categorical_stats, CUSTOMER, "left").fillna(
        0, list(_DISTINCT_COUNT_FEATURES)
    )


def _statistics_exprs(measure: str, total_col: str, suffix: str) -> dict[str, str]:
    stddev_expr = f"sqrt({measure}_squares / ({measure}_count - 1))"
    return {
        total_col: f"coalesce({measure}_sum, 0D)",
        f"average_{suffix}": f"try_divide({measure}_sum, {measure}_count)",
        f"std_{suffix}": f"if({measure}_min < {measure}_max, {stddev_expr}, 0D)",
        f"minimum_{suffix}": f"{measure}_min",
        f"maximum_{suffix}": f"{measure}_max",
    }


def _select_features(summaries: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    feature_exprs = {
        "transaction_count": "transaction_count",
        **_statistics_exprs("amount", "signed_total_amount", "signed_amount"),
        **_statistics_exprs(
            "transaction_value", "total_transaction_value", "transaction_value"
        ),
        "debit_transaction_count": "debits",
        "debit_ratio": "debits / payments",
        **{name: name for name in _DISTINCT_COUNT_FEATURES},
        "average_transaction_hour": "hours / payments",
        "weekend_transaction_ratio": "weekend_payments / payments",
        "night_transaction_ratio": "night_payments / payments",
        "first_transaction": "first_transaction",
        "last_transaction": "last_transaction",
        **{
            name: (
                f"{name}.number"
                if attribute in _NUMERIC_CASTS
                else f"coalesce({name}.text, 'missing')"
            )
            for name, attribute in _DOMINANT_FEATURES.items()
        },
        "active_span_days": "(unix_micros(last_transaction) - unix_micros(first_transaction)) / 86400e6",
    }
    return summaries.selectExpr(
        CUSTOMER,
        *[f"{sql} AS {name}" for name, sql in feature_exprs.items()],
        *extra_cols,
    )
