"""DuckDB SQL for the model evaluation reports. AUC is computed with the rank-sum formula."""

from ledgerlens.queries.customers_sql import VALID_PAYMENTS
from ledgerlens.queries.modelling_sql import MODEL_FRAME
from ledgerlens.queries.scoring_sql import (
    SCORE_HISTORY,
    VALID_REQUESTS,
    unpivot_categories_sql,
    scores_sql,
)

_MODEL_KEYS = "training_id, model_family"
_LOGGED_SCORES = (
    "FROM holdout_scores WHERE is_high_risk IN (0, 1) AND isfinite(probability)"
)
_DISTINCT_SCORES = f"SELECT DISTINCT * {_LOGGED_SCORES}"
_CONFUSION_COLUMNS = "true_positives, false_positives, false_negatives, true_negatives"
_METRIC_COLUMNS = 'accuracy, "precision", recall, f1_score'


def _metrics_sql(predictions_sql: str, keys: str, threshold: str = "0.5") -> str:
    return f"""
SELECT *, (true_positives + true_negatives) / (positives + negatives) AS accuracy,
    coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS "precision",
    coalesce(true_positives / nullif(positives, 0), 0) AS recall,
    coalesce(2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0), 0) AS f1_score,
    (rank_sum - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM (
    SELECT {keys}, avg(probability) AS mean_probability, sum(is_high_risk * middle_rank) AS rank_sum,
        count(*) FILTER (is_high_risk = 1) AS positives,
        count(*) FILTER (is_high_risk = 0) AS negatives,
        count(*) FILTER (is_high_risk = 1 AND probability >= {threshold}) AS true_positives,
        count(*) FILTER (is_high_risk = 0 AND probability >= {threshold}) AS false_positives,
        count(*) FILTER (is_high_risk = 1 AND probability < {threshold}) AS false_negatives,
        count(*) FILTER (is_high_risk = 0 AND probability < {threshold}) AS true_negatives
    FROM (
        SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY probability)
            + (count(*) OVER (PARTITION BY {keys}, probability) - 1) / 2 AS middle_rank
        FROM ({predictions_sql})
    ) GROUP BY {keys}
)"""


SAVED_MODEL_METRICS = f"""
SELECT model_alias, {_CONFUSION_COLUMNS}, {_METRIC_COLUMNS}, roc_auc FROM ({_metrics_sql(scores_sql(MODEL_FRAME), "model_alias")})
"""

_SEGMENTS = f"""
SELECT * REPLACE (coalesce(category, '__missing__') AS category)
FROM ({unpivot_categories_sql(scores_sql(MODEL_FRAME))}) WHERE model_alias = 'champion'
"""
SEGMENT_METRICS = f"""
SELECT feature, category, positives + negatives AS customers, positives, mean_probability, {_METRIC_COLUMNS}, roc_auc
FROM ({_metrics_sql(_SEGMENTS, "feature, category")})
"""

LOGGED_AUC = f"SELECT {_MODEL_KEYS}, positives, negatives, roc_auc FROM ({_metrics_sql(_DISTINCT_SCORES, _MODEL_KEYS)})"

LOGGED_AUC_WITH_DUPLICATES = f"SELECT {_MODEL_KEYS}, positives, negatives, roc_auc FROM ({_metrics_sql(_LOGGED_SCORES, _MODEL_KEYS)})"

MODEL_RANKING = f"""
SELECT *, model_rank = 1 AS is_champion
FROM (
    SELECT {_MODEL_KEYS}, positives + negatives AS testing_rows, {_METRIC_COLUMNS}, roc_auc,
        row_number() OVER (
            PARTITION BY training_id ORDER BY round(roc_auc, 9) DESC NULLS LAST, round(f1_score, 9) DESC, model_family
        )::INT AS model_rank
    FROM ({_metrics_sql(_DISTINCT_SCORES, _MODEL_KEYS)})
)
"""

_AT_THRESHOLDS = f"SELECT *, unnest(range(5, 100, 5))::INT AS threshold_percent FROM ({_DISTINCT_SCORES})"
THRESHOLD_METRICS = f"""
SELECT {_MODEL_KEYS}, threshold_percent, {_CONFUSION_COLUMNS}, {_METRIC_COLUMNS}
FROM ({_metrics_sql(_AT_THRESHOLDS, f"{_MODEL_KEYS}, threshold_percent", "threshold_percent / 100")})
"""

ROC_POINTS = f"""
SELECT {_MODEL_KEYS}, row_number() OVER downwards AS point_no, probability AS threshold,
    (sum(positives) OVER downwards)::BIGINT AS true_positives,
    (sum(negatives) OVER downwards)::BIGINT AS false_positives,
    sum(positives) OVER downwards / nullif(sum(positives) OVER model, 0) AS true_positive_rate,
    sum(negatives) OVER downwards / nullif(sum(negatives) OVER model, 0) AS false_positive_rate
FROM (
    SELECT {_MODEL_KEYS}, probability, sum(is_high_risk) AS positives, sum(1 - is_high_risk) AS negatives
    FROM ({_DISTINCT_SCORES}) GROUP BY 1, 2, 3
)
WINDOW model AS (PARTITION BY {_MODEL_KEYS}), downwards AS (PARTITION BY {_MODEL_KEYS} ORDER BY probability DESC)
"""

CALIBRATION_BANDS = f"""
SELECT {_MODEL_KEYS}, floor(least(greatest(probability * 10, 0), 9))::INT AS band, count(*) AS customers,
    avg(probability) AS mean_probability, avg(is_high_risk) AS observed_rate
FROM ({_DISTINCT_SCORES}) GROUP BY 1, 2, 3
"""

_THRESHOLD = "CASE model_alias WHEN 'champion' THEN 0.8 WHEN 'challenger' THEN 0.3 ELSE 0.5 END::DOUBLE"
_HIGH_RISK_COUNT = f"count(*) FILTER (probability >= {_THRESHOLD})"
DECISIONS_AT_MODEL_THRESHOLDS = f"""
SELECT model_alias, {_THRESHOLD} AS threshold, {_CONFUSION_COLUMNS}, {_METRIC_COLUMNS}, roc_auc,
    high_risk_customers, accepted_requests, high_risk_requests
FROM ({_metrics_sql(scores_sql(MODEL_FRAME), "model_alias", _THRESHOLD)})
JOIN (
    SELECT model_alias, {_HIGH_RISK_COUNT} AS high_risk_customers FROM ({scores_sql("FROM past_profiles")}) GROUP BY 1
) USING (model_alias)
JOIN (
    SELECT model_alias, count(*) AS accepted_requests, {_HIGH_RISK_COUNT} AS high_risk_requests
    FROM ({scores_sql(VALID_REQUESTS)}) GROUP BY 1
) USING (model_alias)
"""

_LAPSES = f"""
WITH paid AS MATERIALIZED (SELECT customer_id, transaction_start_time::DATE AS day FROM ({VALID_PAYMENTS}))
SELECT snapshot_date, risk_probability AS probability, CASE is_high_risk WHEN 1 THEN 0 ELSE 2 END AS marked_from,
    (NOT EXISTS (FROM paid WHERE customer_id = history.customer_id AND date_trunc('month', day) = snapshot_date))::INT
        AS is_high_risk
FROM ({SCORE_HISTORY}) history WHERE last_day(snapshot_date) <= (SELECT max(day) FROM paid)
"""
NEXT_MONTH_LAPSES = f"""
SELECT snapshot_date, positives + negatives AS customers, positives AS lapsed_customers, {_CONFUSION_COLUMNS}, {_METRIC_COLUMNS}, roc_auc
FROM ({_metrics_sql(_LAPSES, "snapshot_date", "marked_from")})
"""
