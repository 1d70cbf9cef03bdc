"""DuckDB SQL for the preprocessing reports."""

from ledgerlens.queries.transactions_sql import finite
from ledgerlens.schema import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS


def _format_each(template: str, columns: tuple[str, ...], separator: str = ", ") -> str:
    return separator.join(template.format(name) for name in columns)


PREDICTOR_ROWS = f"""
SELECT customer_id, {_format_each(finite("{0}") + " AS {0}", NUMERIC_PREDICTORS)}, {", ".join(CATEGORICAL_PREDICTORS)},
    is_high_risk
FROM past_profiles
"""

MODEL_FRAME = f"{PREDICTOR_ROWS} WHERE is_high_risk IN (0, 1)"

TARGET_CHECK = """
SELECT *, positives / nullif(negatives + positives, 0) AS target_rate,
    negatives > 0 AND positives > 0 AND null_labels = 0 AND other_labels = 0 AS passed
FROM (
    SELECT count(*) AS customers,
        count(*) FILTER (is_high_risk = 0) AS negatives,
        count(*) FILTER (is_high_risk = 1) AS positives,
        count(*) FILTER (is_high_risk IS NULL) AS null_labels,
        count(*) FILTER (is_high_risk NOT IN (0, 1)) AS other_labels
    FROM past_profiles
)
"""

SPLIT_SIZES = f"""
SELECT count(*) AS customers, count(*) - ceil(count(*) / 5)::BIGINT AS training_rows,
    ceil(count(*) / 5)::BIGINT AS testing_rows, avg(is_high_risk) AS target_rate, 23 AS feature_count
FROM ({MODEL_FRAME})
"""

CLASS_WEIGHTS = f"""
SELECT customer_id, is_high_risk, count(*) OVER () / (2 * count(*) OVER (PARTITION BY is_high_risk)) AS row_weight
FROM ({MODEL_FRAME})
"""

_IMPUTE_MEDIAN = "coalesce({0}, (SELECT median({0}) FROM taught), 0) AS {0}"
_IMPUTE_MODE = """coalesce({0},
    (SELECT {0} FROM taught WHERE {0} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS {0}"""
_IMPUTED_CTE = f"""
WITH taught AS ({MODEL_FRAME}), filled AS MATERIALIZED (
    SELECT customer_id, is_high_risk, {_format_each(_IMPUTE_MEDIAN, NUMERIC_PREDICTORS)},
        {_format_each(_IMPUTE_MODE, CATEGORICAL_PREDICTORS)}
    FROM ({PREDICTOR_ROWS})
), filled_taught AS (FROM filled WHERE is_high_risk IN (0, 1))"""

MEDIAN_IMPUTED = (
    f"{_IMPUTED_CTE} SELECT customer_id, {', '.join(NUMERIC_PREDICTORS)} FROM filled"
)

MODE_IMPUTED = f"{_IMPUTED_CTE} SELECT customer_id, {', '.join(CATEGORICAL_PREDICTORS)} FROM filled"

_SCALING_STDDEV = "CASE WHEN min({0}) < max({0}) THEN stddev_pop({0}) ELSE 1 END"
SCALING_TERMS = _IMPUTED_CTE + _format_each(
    """
SELECT '{0}' AS feature, (SELECT count(*) - count({0}) FROM taught) AS missing_rows,
    (SELECT coalesce(median({0}), 0) FROM taught) AS fill_value, avg({0}) AS center, """
    + _SCALING_STDDEV
    + " AS spread FROM filled_taught",
    NUMERIC_PREDICTORS,
    " UNION ALL",
)


def _woe_sql(table_name: str) -> str:
    counts_sql = _format_each(
        """SELECT '{0}' AS feature, coalesce({0}::VARCHAR, '__missing__') AS category,
            count(*) FILTER (is_high_risk = 1) AS event_rows, count(*) FILTER (is_high_risk = 0) AS non_event_rows
        FROM """ + table_name + " GROUP BY 2",
        CATEGORICAL_PREDICTORS,
        " UNION ALL ",
    )
    return f"""
SELECT *, greatest(-20, least(20, ln(non_event_share / event_share))) AS woe
FROM (
    SELECT *, (event_rows + 0.5) / sum(event_rows + 0.5) OVER (PARTITION BY feature) AS event_share,
        (non_event_rows + 0.5) / sum(non_event_rows + 0.5) OVER (PARTITION BY feature) AS non_event_share
    FROM ({counts_sql})
)"""


_WOE = """coalesce((SELECT woe FROM evidence
    WHERE feature = '{0}' AND category = coalesce({0}::VARCHAR, '__missing__')), 0) AS woe_{0}"""
_WOE_CTE = f"WITH taught AS ({MODEL_FRAME}), evidence AS ({_woe_sql('taught')})"

WOE_TABLE = f"{_WOE_CTE} SELECT feature, category, event_rows, non_event_rows, woe FROM evidence"

INFORMATION_VALUES = f"""{_WOE_CTE}
SELECT feature, count(*) AS categories, sum((non_event_share - event_share) * woe) AS information_value
FROM evidence GROUP BY 1
"""

WOE_ENCODED = f"{_WOE_CTE} SELECT customer_id, {_format_each(_WOE, CATEGORICAL_PREDICTORS)} FROM past_profiles"

_SCALED = (
    "({0} - (SELECT avg({0}) FROM filled_taught)) / (SELECT "
    + _SCALING_STDDEV
    + " FROM filled_taught) AS {0}"
)
MODEL_INPUTS = f"""{_IMPUTED_CTE}, evidence AS ({_woe_sql("filled_taught")})
SELECT customer_id, {_format_each(_SCALED, NUMERIC_PREDICTORS)}, {_format_each(_WOE, CATEGORICAL_PREDICTORS)} FROM filled
"""

_EXCLUDED = ("recency", "transaction_count", "total_transaction_value")
_AUDITED = (*NUMERIC_PREDICTORS, *_EXCLUDED)
_ALL_NUMERIC_IMPUTED_CTE = f"""
WITH numbers AS (
    SELECT customer_id, is_high_risk, {_format_each(finite("{0}::DOUBLE") + " AS {0}", _AUDITED)} FROM past_profiles
), taught AS (FROM numbers WHERE is_high_risk IN (0, 1)), filled AS MATERIALIZED (
    SELECT customer_id, is_high_risk, {_format_each(_IMPUTE_MEDIAN, _AUDITED)} FROM numbers
), filled_taught AS (FROM filled WHERE is_high_risk IN (0, 1))"""

SELECTED_INPUTS = f"""
SELECT scaled.*, woe_dominant_pricing_strategy, woe_dominant_channel
FROM ({_ALL_NUMERIC_IMPUTED_CTE} SELECT customer_id, {_format_each(_SCALED, (*_EXCLUDED[1:], "debit_ratio"))} FROM filled) scaled
JOIN ({MODEL_INPUTS}) USING (customer_id)
"""

_MEAN_RANK = (
    "rank() OVER (ORDER BY {0}) + (count(*) OVER (PARTITION BY {0}) - 1) / 2 AS {0}"
)
LABEL_LEAKAGE = f"""{_ALL_NUMERIC_IMPUTED_CTE},
ranked AS MATERIALIZED (SELECT is_high_risk AS y, {_format_each(_MEAN_RANK, _AUDITED)} FROM filled_taught)""" + _format_each(
    f"""
SELECT '{{0}}' AS column_name, '{{0}}' NOT IN {_EXCLUDED} AS is_predictor,
    (sum(y * {{0}}) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS roc_auc,
    {finite("corr({0}, recency)")} AS recency_correlation,
    {finite("corr({0}, transaction_count)")} AS frequency_correlation,
    {finite("corr({0}, total_transaction_value)")} AS monetary_correlation
FROM ranked""",
    _AUDITED,
    " UNION ALL",
)
