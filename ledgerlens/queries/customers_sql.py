"""DuckDB SQL for the customer reports."""

from ledgerlens.queries.transactions_sql import ACCEPTED_RECORDS, TYPED_PAYMENTS
from ledgerlens.schema import TRANSACTION_COLUMNS

VALID_PAYMENTS = f"FROM ({TYPED_PAYMENTS}) WHERE customer_id IS NOT NULL AND transaction_start_time IS NOT NULL"

_DOMINANT_FEATURES = {
    "dominant_product_category": "product_category",
    "dominant_channel": "channel_id",
    "dominant_provider": "provider_id",
    "dominant_pricing_strategy": "pricing_strategy",
}


def profiles_sql(payments_sql: str, keys: str = "customer_id") -> str:
    count_exprs = ", ".join(
        f"count({name}) OVER (PARTITION BY {keys}, {name}) AS {name}_uses"
        for name in _DOMINANT_FEATURES.values()
    )

    def mode_sql(name: str) -> str:
        return f"first({name} ORDER BY {name}_uses DESC, {name})"

    return f"""
SELECT {keys},
    count(transaction_id) AS transaction_count,
    coalesce(sum(amount), 0) AS signed_total_amount,
    avg(amount) AS average_signed_amount,
    coalesce(stddev_samp(amount), 0) AS std_signed_amount,
    min(amount) AS minimum_signed_amount,
    max(amount) AS maximum_signed_amount,
    coalesce(sum(transaction_value), 0) AS total_transaction_value,
    avg(transaction_value) AS average_transaction_value,
    coalesce(stddev_samp(transaction_value), 0) AS std_transaction_value,
    min(transaction_value) AS minimum_transaction_value,
    max(transaction_value) AS maximum_transaction_value,
    count(*) FILTER (amount < 0) AS debit_transaction_count,
    count(*) FILTER (amount < 0) / count(*) AS debit_ratio,
    count(DISTINCT product_id) AS unique_products,
    count(DISTINCT product_category) AS unique_product_categories,
    count(DISTINCT channel_id) AS unique_channels,
    count(DISTINCT provider_id) AS unique_providers,
    count(DISTINCT paid_at::DATE) AS active_days,
    avg(hour(paid_at)) AS average_transaction_hour,
    avg((isodow(paid_at) >= 6)::INT) AS weekend_transaction_ratio,
    avg((hour(paid_at) < 6)::INT) AS night_transaction_ratio,
    min(paid_at) AS first_transaction,
    max(paid_at) AS last_transaction,
    coalesce({mode_sql("product_category")}, 'missing') AS dominant_product_category,
    coalesce({mode_sql("channel_id")}, 'missing') AS dominant_channel,
    coalesce({mode_sql("provider_id")}, 'missing') AS dominant_provider,
    {mode_sql("pricing_strategy")} AS dominant_pricing_strategy,
    (epoch_us(max(paid_at)) - epoch_us(min(paid_at))) / 86400e6 AS active_span_days
FROM (SELECT *, transaction_start_time AS paid_at, {count_exprs} FROM ({payments_sql}))
GROUP BY {keys}
"""


CUSTOMER_PROFILES = profiles_sql(VALID_PAYMENTS)

DELIVERED_PROFILES = profiles_sql(
    f"SELECT DISTINCT {', '.join(TRANSACTION_COLUMNS)} FROM ({ACCEPTED_RECORDS}) WHERE customer_id IS NOT NULL"
)

DOMINANT_VALUES = " UNION ALL ".join(f"""
SELECT customer_id, '{name}' AS column_name,
    coalesce(first({name} ORDER BY uses DESC, {name})::VARCHAR, 'missing') AS dominant_value,
    max(uses) AS value_rows, sum(uses)::BIGINT AS filled_rows, count({name}) FILTER (uses = most) AS tied_values
FROM (
    SELECT customer_id, {name}, count({name}) AS uses, max(count({name})) OVER (PARTITION BY customer_id) AS most
    FROM ({VALID_PAYMENTS}) GROUP BY 1, 2
) GROUP BY 1
""" for name in _DOMINANT_FEATURES.values())

PROFILE_AUDIT = f"""
WITH profiles AS ({CUSTOMER_PROFILES})
SELECT (SELECT count(*) FROM payments) AS transaction_rows,
    (SELECT count(DISTINCT customer_id) FROM payments) AS unique_customers,
    count(*) AS feature_rows,
    28 AS feature_count,
    count(*) - count(DISTINCT customer_id) AS duplicate_customer_ids,
    (SELECT sum(value)::BIGINT FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM profiles) ON COLUMNS(*)))
        AS missing_values,
    count(*) = (SELECT count(DISTINCT customer_id) FROM payments) AS coverage_passed
FROM profiles
"""

_RFM = """customer_id, snapshot_date, (snapshot_date - max(transaction_start_time)::DATE)::BIGINT AS recency,
    count(transaction_id) AS frequency, coalesce(sum(transaction_value), 0) AS monetary_value"""

RFM_METRICS = f"""
SELECT {_RFM}
FROM (SELECT *, (max(transaction_start_time) OVER ())::DATE + 1 AS snapshot_date FROM ({VALID_PAYMENTS}))
GROUP BY 1, 2
"""

SCALED_RFM = f"""
SELECT customer_id,
    coalesce((r - avg(r) OVER ()) / nullif(stddev_pop(r) OVER (), 0), 0) AS recency_scaled,
    coalesce((f - avg(f) OVER ()) / nullif(stddev_pop(f) OVER (), 0), 0) AS frequency_scaled,
    coalesce((m - avg(m) OVER ()) / nullif(stddev_pop(m) OVER (), 0), 0) AS monetary_scaled
FROM (
    SELECT customer_id, ln(1 + recency) AS r, ln(1 + frequency) AS f, ln(1 + greatest(monetary_value, 0)) AS m
    FROM ({RFM_METRICS})
)
"""

PAYMENTS_BEFORE_SNAPSHOTS = f"""
WITH usable AS ({VALID_PAYMENTS})
FROM usable JOIN (SELECT DISTINCT last_day(transaction_start_time) + 1 AS snapshot_date FROM usable)
    ON transaction_start_time < snapshot_date
"""

RFM_SNAPSHOTS = f"SELECT {_RFM} FROM ({PAYMENTS_BEFORE_SNAPSHOTS}) GROUP BY 1, 2"
