"""Scoring reports in DuckDB SQL."""

from ledgerlens.queries.customers_sql import (
    CUSTOMER_PROFILES,
    PAYMENTS_BEFORE_SNAPSHOTS,
    profiles_sql,
)
from ledgerlens.queries.transactions_sql import finite
from ledgerlens.schema import (
    CATEGORICAL_PREDICTORS,
    NUMERIC_PREDICTORS,
    PREDICTOR_TYPES,
)

_FIELD_TYPES = {"customer_id": "string", **PREDICTOR_TYPES}


def unpivot_categories_sql(source_query: str) -> str:
    """Build SQL that unpivots the categorical predictors into ``feature`` and ``category`` columns."""
    cast_exprs = ", ".join(f"{name}::VARCHAR" for name in CATEGORICAL_PREDICTORS)
    return f"SELECT *, unnest({list(CATEGORICAL_PREDICTORS)}) AS feature, unnest([{cast_exprs}]) AS category FROM ({source_query})"


_NUMERIC_CASES = " ".join(
    f"WHEN '{name}' THEN {finite(f'{name}::DOUBLE')}" for name in NUMERIC_PREDICTORS
)
_CATEGORICAL_CASES = " ".join(
    f"WHEN '{name}' THEN {name}::VARCHAR" for name in CATEGORICAL_PREDICTORS
)
_TERMS = f"""list_concat(
    list_transform(numeric_terms, lambda t: struct_pack(feature := t.feature, coefficient := t.coefficient,
        value := (coalesce(CASE t.feature {_NUMERIC_CASES} END, t.fill_value) - t.center) / t.spread)),
    list_transform(category_terms, lambda t: struct_pack(feature := t.feature, coefficient := t.coefficient,
        value := coalesce(list_filter(
            t.woes, lambda w: w.category = coalesce(CASE t.feature {_CATEGORICAL_CASES} END, t.fill_value))[1].woe, 0))))"""


def scores_sql(profiles_query: str) -> str:
    """Build SQL that scores each profile with each saved model, adding ``model_alias``, ``terms``, ``probability``."""
    return f"""
SELECT *,
    1 / (1 + exp(least(709, -intercept - list_sum(list_transform(terms, lambda t: t.coefficient * t.value)))))
        AS probability
FROM (SELECT profile.*, model_alias, intercept, {_TERMS} AS terms FROM ({profiles_query}) profile, saved_models)
"""


def decisions_sql(profiles_query: str) -> str:
    """Build SQL that adds the champion model's probability and decision to each profile."""
    return f"""
SELECT *, round(probability, 6) AS risk_probability, (probability >= 0.5)::INT AS is_high_risk,
    CASE WHEN probability >= 0.5 THEN 'high_risk' ELSE 'lower_risk' END AS risk_label
FROM ({scores_sql(profiles_query)}) WHERE model_alias = 'champion'
"""


REQUEST_VIOLATIONS = rf"""
WITH objects AS MATERIALIZED (
    FROM score_requests WHERE CASE WHEN json_valid(request_body) THEN json_type(request_body) = 'OBJECT' END
), members AS (
    SELECT request_id, name, kind, json_type(request_body, '$.' || name) AS sent_as,
        json_extract_string(request_body, '$.' || name) AS text,
        CASE WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN {finite("try_cast(text AS DOUBLE)")} END AS number
    FROM (
        SELECT *, unnest({list(_FIELD_TYPES)}) AS name, unnest({list(_FIELD_TYPES.values())}) AS kind FROM objects
    )
)
SELECT request_id, '' AS field_name, 'malformed' AS problem FROM score_requests ANTI JOIN objects USING (request_id)
UNION ALL
SELECT request_id, name, 'unknown' FROM (SELECT request_id, unnest(json_keys(request_body)) AS name FROM objects)
WHERE name NOT IN {tuple(_FIELD_TYPES)}
UNION ALL
SELECT request_id, name, CASE
    WHEN text IS NULL THEN CASE WHEN name != 'customer_id' THEN 'missing' END
    WHEN kind = 'string' THEN CASE WHEN sent_as != 'VARCHAR' THEN 'wrong_type' END
    WHEN number IS NULL THEN 'wrong_type'
    WHEN kind = 'int' THEN CASE WHEN number % 1 != 0 OR try_cast(number AS INT) IS NULL THEN 'wrong_type' END
    WHEN number < 0 AND name NOT IN ('average_signed_amount', 'minimum_signed_amount', 'maximum_signed_amount')
        OR number > 1 AND name LIKE '%_ratio' OR number > 23 AND name = 'average_transaction_hour'
        THEN 'out_of_range' END AS problem
FROM members WHERE problem IS NOT NULL
"""

_TYPED_FIELDS = ", ".join(
    f"json_extract_string(request_body, '$.{name}')::{data_type} AS {name}"
    for name, data_type in _FIELD_TYPES.items()
)
VALID_REQUESTS = f"""
WITH valid AS MATERIALIZED (FROM score_requests ANTI JOIN ({REQUEST_VIOLATIONS}) USING (request_id))
SELECT request_id, timezone('UTC', received_at) AS received_at, {_TYPED_FIELDS} FROM valid
"""

DECODED_REQUESTS = f"SELECT * EXCLUDE (received_at) FROM ({VALID_REQUESTS})"

REJECTIONS_BY_DAY = f"""
WITH findings AS (
    SELECT *, timezone('UTC', received_at)::DATE AS request_date
    FROM score_requests LEFT JOIN ({REQUEST_VIOLATIONS}) USING (request_id)
), days AS (
    SELECT request_date, count(DISTINCT request_id) AS day_requests,
        count(DISTINCT request_id) FILTER (problem IS NOT NULL) AS day_rejected
    FROM findings GROUP BY 1
)
SELECT request_date, field_name, problem, count(*) AS requests, day_requests, day_rejected,
    count(*) / day_requests AS share
FROM findings JOIN days USING (request_date) WHERE problem IS NOT NULL GROUP BY 1, 2, 3, 5, 6
"""

REQUEST_ANSWERS = f"""
SELECT request_id, probability IS NOT NULL AS accepted, customer_id, risk_probability, is_high_risk, risk_label,
    CASE WHEN accepted THEN 0.5::DOUBLE END AS threshold, CASE WHEN accepted THEN 'customer-risk' END AS model_name
FROM score_requests LEFT JOIN ({decisions_sql(VALID_REQUESTS)}) USING (request_id)
"""

UNSEEN_CATEGORIES = f"""
WITH accepted AS ({VALID_REQUESTS}), known AS (
    SELECT term.feature, unnest(list_transform(term.woes, lambda w: w.category)) AS category
    FROM (SELECT unnest(category_terms) AS term FROM saved_models WHERE model_alias = 'champion')
)
SELECT feature, category, count(*) AS requests, count(*) / (SELECT count(*) FROM accepted) AS share,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM ({unpivot_categories_sql("FROM accepted")}) ANTI JOIN known USING (feature, category) GROUP BY 1, 2
"""

CHANGED_DECISIONS = f"""
WITH scores AS ({scores_sql(VALID_REQUESTS)})
SELECT model_alias, count(*) AS requests,
    count(*) FILTER (probability >= 0.5 AND serving >= 0.5) AS both_high,
    count(*) FILTER (probability < 0.5 AND serving < 0.5) AS both_lower,
    count(*) FILTER (probability >= 0.5 AND serving < 0.5) AS newly_high,
    count(*) FILTER (probability < 0.5 AND serving >= 0.5) AS newly_lower,
    avg(probability - serving) AS mean_difference, max(abs(probability - serving)) AS largest_difference
FROM scores
JOIN (SELECT request_id, probability AS serving FROM scores WHERE model_alias = 'champion') USING (request_id)
WHERE model_alias != 'champion' GROUP BY 1
"""

CUSTOMER_SCORES = f"""
SELECT customer_id, risk_probability, is_high_risk, risk_label FROM ({decisions_sql(CUSTOMER_PROFILES)})
"""

RISK_BY_SEGMENT = f"""
SELECT dominant_product_category, dominant_channel, count(*) AS customers,
    sum(is_high_risk)::BIGINT AS high_risk_customers, avg(is_high_risk) AS high_risk_share,
    avg(probability) AS mean_probability, sum(total_transaction_value) AS total_value,
    sum(is_high_risk * total_transaction_value) AS high_risk_value
FROM ({decisions_sql(CUSTOMER_PROFILES)}) GROUP BY 1, 2
"""

SCORE_HISTORY = f"""
SELECT customer_id, snapshot_date, transaction_count, risk_probability, is_high_risk,
    lag(is_high_risk) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS previous_high_risk
FROM ({decisions_sql(profiles_sql(PAYMENTS_BEFORE_SNAPSHOTS, "customer_id, snapshot_date"))})
"""

RISK_REASONS = f"""
SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY added_log_odds DESC, feature)::INT AS reason_rank,
    feature, added_log_odds
FROM (
    SELECT customer_id, term.feature, term.coefficient * term.value AS added_log_odds
    FROM (SELECT customer_id, unnest(terms) AS term FROM ({decisions_sql(CUSTOMER_PROFILES)}) WHERE is_high_risk = 1)
) WHERE added_log_odds > 0 QUALIFY reason_rank <= 3
"""

PREDICTOR_DRIFT = f"""
SELECT term.feature, count(*) AS requests, avg(clipped) AS mean_shift, stddev_pop(clipped) AS spread_ratio,
    avg((abs(term.value) > 3)::INT) AS outlier_share, median(clipped) AS median_shift
FROM (
    SELECT term, greatest(-100, least(100, term.value)) AS clipped
    FROM (SELECT unnest(terms) AS term FROM ({decisions_sql(VALID_REQUESTS)}))
) WHERE term.feature IN {NUMERIC_PREDICTORS} GROUP BY 1
"""
