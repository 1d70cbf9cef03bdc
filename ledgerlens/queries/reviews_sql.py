"""Review cleaning, analysis and loading in DuckDB SQL."""

from ledgerlens.operators.themes import GENERAL_THEME
from ledgerlens.queries.transactions_sql import parse_timestamp_sql
from ledgerlens.schema import REVIEW_CONTENT

_CONTENT_COLUMNS = ", ".join(REVIEW_CONTENT)
_ANALYSIS_COLUMNS = "model_label, sentiment_score, sentiment_label, sentiment_polarity, identified_theme, theme_keywords"


def words(text_expr: str) -> str:
    return rf"list_transform(regexp_extract_all(coalesce({text_expr}, ''), '[\pL\pN]+'), lambda w: lower(w))"


def with_polarity(reviews_query: str) -> str:
    return f"""
SELECT *, CASE sentiment_label WHEN 'neutral' THEN 0 WHEN 'positive' THEN sentiment_score
    WHEN 'negative' THEN -sentiment_score END AS sentiment_polarity
FROM (
    SELECT *, CASE WHEN lower(model_label) IN ('positive', 'negative') AND isfinite(sentiment_score)
        THEN CASE WHEN sentiment_score < 0.7::DOUBLE THEN 'neutral' ELSE lower(model_label) END END AS sentiment_label
    FROM ({reviews_query})
)"""


def with_topic(
    reviews_query: str, list_kind: str = "theme", default_topic: str = GENERAL_THEME
) -> str:
    return f"""
WITH texts AS MATERIALIZED ({reviews_query}), entries AS (
    SELECT topic, array_to_string({words("keyword")}, ' ') AS phrase, max(weight) AS weight
    FROM review_lexicon WHERE list_kind = '{list_kind}' GROUP BY 1, 2 HAVING phrase != ''
), winners AS (
    SELECT review_id, topic, sum(weight) AS total, string_agg(phrase, ', ' ORDER BY phrase) AS phrases
    FROM (SELECT review_id, ' ' || array_to_string({words("review_text")}, ' ') || ' ' AS plain FROM texts)
    JOIN entries ON contains(plain, ' ' || phrase || ' ')
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY total DESC, topic) = 1
)
SELECT texts.*, coalesce(topic, '{default_topic}') AS identified_theme, coalesce(total, 0)::BIGINT AS theme_score,
    coalesce(phrases, '') AS theme_keywords
FROM texts LEFT JOIN winners USING (review_id)"""


def with_prediction(reviews_query: str) -> str:
    return f"""
WITH versions AS MATERIALIZED (SELECT *, {words("review_text")}[1:512] AS heard FROM ({reviews_query})), margins AS (
    SELECT review_id, collected_at, sum(weight) AS margin
    FROM (SELECT review_id, collected_at, unnest(heard) AS word FROM versions) JOIN sentiment_weights USING (word)
    GROUP BY 1, 2
)
SELECT versions.*, len(heard)::INT AS words_read,
    CASE WHEN margin < 0 THEN 'NEGATIVE' ELSE 'POSITIVE' END AS model_label,
    1 / (1 + exp(-abs(coalesce(margin, 0)))) AS sentiment_score
FROM versions LEFT JOIN margins USING (review_id, collected_at)"""


CLEANED_REVIEWS = f"""
SELECT review_id, {_CONTENT_COLUMNS}, collected_at
FROM (
    SELECT review_id, bank_id, trim(review_text, ' ' || chr(9) || chr(10) || chr(13)) AS review_text, rating,
        ({parse_timestamp_sql("review_time")})::DATE AS review_date, review_source, timezone('UTC', collected_at) AS collected_at
    FROM app_reviews JOIN banks USING (app_id)
)
WHERE review_text != '' AND review_date IS NOT NULL AND rating BETWEEN 1 AND 5
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY collected_at DESC) = 1
"""

REJECTIONS_BY_APP = f"""
SELECT app_id, reason, count(*) AS rejected_rows, count(*) / sum(count(*)) OVER (PARTITION BY app_id) AS share
FROM (
    SELECT app_id, CASE WHEN NOT regexp_matches(coalesce(review_text, ''), '[^ \\t\\r\\n]') THEN 'empty_text'
        WHEN {parse_timestamp_sql("review_time")} IS NULL THEN 'invalid_time'
        WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'invalid_rating'
        WHEN app_id NOT IN (SELECT app_id FROM banks) THEN 'unknown_app' END AS reason
    FROM app_reviews
) GROUP BY 1, 2 QUALIFY reason IS NOT NULL
"""

WORD_WEIGHT_PREDICTIONS = f"""
SELECT review_id, timezone('UTC', collected_at) AS collected_at, words_read, model_label, sentiment_score
FROM ({with_prediction("SELECT DISTINCT * FROM app_reviews")})
"""

STORED_POLARITY = f"""
SELECT review_id, bank_id, sentiment_label, sentiment_polarity FROM ({with_polarity("FROM stored_reviews")})
"""

STORED_THEMES = f"""
SELECT review_id, identified_theme, theme_score, theme_keywords FROM ({with_topic("FROM stored_reviews")})
"""

ANALYSED_REVIEWS = f"""
SELECT review_id, {_CONTENT_COLUMNS}, {_ANALYSIS_COLUMNS} FROM ({with_topic(with_polarity(with_prediction(CLEANED_REVIEWS)))})
"""

_MERGED_COLUMNS = ", ".join(
    f"CASE WHEN merge_action IN ('inserted', 'updated') THEN i.{name} ELSE s.{name} END AS {name}"
    for name in (*REVIEW_CONTENT, "model_label", "sentiment_score")
)
MERGED_WITH_PREDICTIONS = f"""
SELECT review_id,
    CASE WHEN s.review_id IS NULL THEN 'inserted' WHEN i.review_id IS NULL THEN 'kept'
        WHEN {" AND ".join(f"s.{name} IS NOT DISTINCT FROM i.{name}" for name in REVIEW_CONTENT)} THEN 'unchanged'
        WHEN i.collected_at > timezone('UTC', s.updated_at) THEN 'updated' ELSE 'stale' END AS merge_action,
    {_MERGED_COLUMNS},
    coalesce(timezone('UTC', s.created_at), i.collected_at) AS created_at,
    CASE WHEN merge_action IN ('inserted', 'updated') THEN i.collected_at ELSE timezone('UTC', s.updated_at) END
        AS updated_at
FROM stored_reviews s FULL JOIN ({with_prediction(CLEANED_REVIEWS)}) i USING (review_id)
"""

MERGED_REVIEWS = f"SELECT review_id, {_CONTENT_COLUMNS}, created_at, updated_at, merge_action FROM ({MERGED_WITH_PREDICTIONS})"

LOADED_REVIEWS = f"""
SELECT review_id, {_CONTENT_COLUMNS}, {_ANALYSIS_COLUMNS}, created_at, updated_at
FROM ({with_topic(with_polarity(MERGED_WITH_PREDICTIONS))})
"""

_INVALID_RATING_COUNT = "count(*) FILTER (rating IS NULL OR rating NOT BETWEEN 1 AND 5)"
_CHECKS = (
    ("bank_id_unique", "banks", "count(*) - count(DISTINCT [bank_id])"),
    ("bank_name_unique", "banks", "count(*) - count(DISTINCT [bank_name])"),
    ("app_id_unique", "banks", "count(*) - count(DISTINCT [app_id])"),
    ("stored_id_unique", "stored_reviews", "count(*) - count(DISTINCT [review_id])"),
    (
        "stored_bank_known",
        "stored_reviews",
        "count(*) FILTER (bank_id NOT IN (SELECT bank_id FROM banks))",
    ),
    ("stored_rating_valid", "stored_reviews", _INVALID_RATING_COUNT),
    ("incoming_id_unique", "app_reviews", "count(*) - count(DISTINCT [review_id])"),
    (
        "incoming_bank_known",
        "app_reviews",
        "count(*) FILTER (app_id NOT IN (SELECT app_id FROM banks))",
    ),
    ("incoming_rating_valid", "app_reviews", _INVALID_RATING_COUNT),
)
INTEGRITY_CHECKS = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS checked_rows, {count_expr} AS violations, {count_expr} = 0 AS passed "
    f"FROM {table}"
    for name, table, count_expr in _CHECKS
)
