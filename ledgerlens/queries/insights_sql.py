"""DuckDB SQL for the per-bank review reports."""

from ledgerlens.operators.themes import GENERAL_DRIVER, GENERAL_THEME
from ledgerlens.queries.reviews_sql import (
    MERGED_WITH_PREDICTIONS,
    with_polarity,
    with_topic,
    words,
)

_STORED_REVIEWS = with_polarity("FROM stored_reviews")
_NEGATIVE_REVIEWS = f"FROM ({_STORED_REVIEWS}) WHERE sentiment_label = 'negative'"
_SHARE = "count(*) / sum(count(*)) OVER (PARTITION BY bank_id) AS share"

SENTIMENT_SHARES = f"""
SELECT bank_id, label AS sentiment_label, count(*) AS reviews, {_SHARE},
    sum(count(sentiment_polarity)) OVER bank / sum(count(*)) OVER bank AS coverage,
    (sum(count(*)) OVER (PARTITION BY label))::BIGINT AS overall_reviews,
    sum(count(*)) OVER (PARTITION BY label) / (SELECT count(*) FROM stored_reviews) AS overall_share
FROM (SELECT *, coalesce(sentiment_label, 'unlabelled') AS label FROM ({_STORED_REVIEWS}))
GROUP BY bank_id, label WINDOW bank AS (PARTITION BY bank_id)
"""

THEME_SHARES = f"""
WITH themed AS ({with_topic(_STORED_REVIEWS)})
FROM (
    SELECT bank_id, identified_theme, count(*) AS reviews, {_SHARE}, avg(sentiment_polarity) AS mean_polarity
    FROM themed GROUP BY 1, 2
) JOIN (
    SELECT identified_theme, count(*) AS overall_reviews, count(*) / (SELECT count(*) FROM themed) AS overall_share,
        avg(sentiment_polarity) AS overall_mean_polarity
    FROM themed GROUP BY 1
) USING (identified_theme)
"""

LEADING_ISSUES = f"""
SELECT bank_id, identified_theme, reviews, share, mean_polarity
FROM ({THEME_SHARES}) WHERE identified_theme != '{GENERAL_THEME}'
QUALIFY row_number() OVER (PARTITION BY bank_id ORDER BY reviews DESC, identified_theme) = 1
"""

RATING_ALIGNMENT = f"""
SELECT bank_id, rating, count(*) AS reviews,
    count(*) FILTER (sentiment_label = 'positive') / count(*) AS positive_share,
    count(*) FILTER (sentiment_label = 'neutral') / count(*) AS neutral_share,
    count(*) FILTER (sentiment_label = 'negative') / count(*) AS negative_share,
    avg(sentiment_polarity) AS mean_polarity
FROM ({_STORED_REVIEWS}) WHERE rating BETWEEN 1 AND 5 GROUP BY 1, 2
"""

RATING_DISTRIBUTION = """
SELECT bank_id, rating, count(review_id) AS reviews,
    count(review_id) / nullif(sum(count(review_id)) OVER (PARTITION BY bank_id), 0) AS share
FROM (SELECT bank_id, unnest([1, 2, 3, 4, 5]) AS rating FROM banks) LEFT JOIN stored_reviews USING (bank_id, rating)
GROUP BY 1, 2
"""


def monthly_sentiment_sql(reviews_sql: str) -> str:
    return f"""
SELECT bank_id, date_trunc('month', review_date)::DATE AS month_start, count(*) AS reviews,
    count(*) FILTER (sentiment_label = 'positive') AS positive_reviews,
    count(*) FILTER (sentiment_label = 'neutral') AS neutral_reviews,
    count(*) FILTER (sentiment_label = 'negative') AS negative_reviews,
    avg(sentiment_polarity) AS mean_polarity
FROM ({reviews_sql}) WHERE review_date IS NOT NULL GROUP BY 1, 2
"""


MONTHLY_SENTIMENT = monthly_sentiment_sql(_STORED_REVIEWS)

MONTHLY_COMPLAINTS = f"""
WITH months AS ({MONTHLY_SENTIMENT}), issues AS (
    SELECT bank_id, identified_theme, date_trunc('month', review_date)::DATE AS month_start, count(*) AS complaints
    FROM ({with_topic(_NEGATIVE_REVIEWS)}) WHERE identified_theme != '{GENERAL_THEME}' GROUP BY 1, 2, 3
)
SELECT i.*, i.complaints / m.reviews AS share, coalesce(pi.complaints, 0) AS previous_complaints,
    coalesce(pi.complaints, 0) / pm.reviews AS previous_share
FROM issues i
JOIN months m ON m.bank_id = i.bank_id AND m.month_start = i.month_start
LEFT JOIN months pm ON pm.bank_id = i.bank_id AND pm.month_start = i.month_start - INTERVAL 1 MONTH
LEFT JOIN issues pi
    ON pi.bank_id = i.bank_id AND pi.identified_theme = i.identified_theme AND pi.month_start = pm.month_start
"""


def _ranked_topics_sql(
    matched_sql: str, max_keywords: int, condition: str = "true"
) -> str:
    return f"""
WITH matched AS ({matched_sql}), commonest AS (
    SELECT bank_id, identified_theme,
        array_to_string(list(phrase ORDER BY uses DESC, phrase)[1:{max_keywords}], ', ') AS phrases
    FROM (
        SELECT bank_id, identified_theme, phrase, count(*) AS uses
        FROM (SELECT *, unnest(string_split(theme_keywords, ', ')) AS phrase FROM matched WHERE theme_keywords != '')
        GROUP BY 1, 2, 3
    ) GROUP BY 1, 2
)
SELECT *, coalesce(phrases, '') AS keywords,
    row_number() OVER (PARTITION BY bank_id ORDER BY reviews DESC, identified_theme)::INT AS place
FROM (
    SELECT bank_id, identified_theme, count(*) AS reviews, {_SHARE}, avg(sentiment_polarity) AS mean_polarity
    FROM matched GROUP BY 1, 2
) LEFT JOIN commonest USING (bank_id, identified_theme) WHERE {condition}"""


def _drivers_sql(reviews_sql: str) -> str:
    matched_sql = with_topic(
        f"FROM ({reviews_sql}) WHERE sentiment_label = 'positive'",
        "driver",
        GENERAL_DRIVER,
    )
    return f"""
SELECT bank_id, identified_theme AS driver, place AS driver_rank, reviews, share, keywords
FROM ({_ranked_topics_sql(matched_sql, 5)})"""


def _pain_points_sql(reviews_sql: str) -> str:
    matched_sql = with_topic(f"FROM ({reviews_sql}) WHERE sentiment_label = 'negative'")
    return f"""
SELECT bank_id, identified_theme, place AS pain_rank, reviews, share, mean_polarity, keywords
FROM ({_ranked_topics_sql(matched_sql, 3, f"identified_theme != '{GENERAL_THEME}'")})"""


def _scorecard_sql(reviews_sql: str) -> str:
    return f"""
SELECT bank_id, bank_name, count(review_id) AS reviews, avg(rating) FILTER (rating BETWEEN 1 AND 5) AS average_rating,
    count(*) FILTER (sentiment_label = 'positive') / nullif(count(review_id), 0) AS positive_share,
    count(*) FILTER (sentiment_label = 'negative') / nullif(count(review_id), 0) AS negative_share,
    avg(sentiment_polarity) AS mean_polarity
FROM banks LEFT JOIN ({reviews_sql}) USING (bank_id) GROUP BY 1, 2"""


def _comparison_sql(reviews_sql: str) -> str:
    return f"""
FROM ({_scorecard_sql(reviews_sql)})
LEFT JOIN (
    SELECT bank_id, driver AS top_driver, share AS top_driver_share FROM ({_drivers_sql(reviews_sql)}) WHERE driver_rank = 1
) USING (bank_id)
LEFT JOIN (
    SELECT bank_id, identified_theme AS top_pain_point, share AS top_pain_share
    FROM ({_pain_points_sql(reviews_sql)}) WHERE pain_rank = 1
) USING (bank_id)"""


SATISFACTION_DRIVERS = _drivers_sql(_STORED_REVIEWS)
PAIN_POINTS = _pain_points_sql(_STORED_REVIEWS)
BANK_SCORECARD = _scorecard_sql(_STORED_REVIEWS)
BANK_COMPARISON = _comparison_sql(_STORED_REVIEWS)

BANK_COMPARISON_AFTER_LOAD = f"""
WITH loaded AS MATERIALIZED ({with_polarity(MERGED_WITH_PREDICTIONS)})
SELECT *,
    (SELECT count(*) FROM loaded l WHERE l.bank_id = c.bank_id AND merge_action = 'inserted') AS inserted_reviews,
    (SELECT count(*) FROM loaded l WHERE l.bank_id = c.bank_id AND merge_action = 'updated') AS updated_reviews
FROM ({_comparison_sql("FROM loaded")}) c
"""


def _term_counts_sql(reviews_sql: str) -> str:
    return f"""
WITH texts AS (
    SELECT bank_id, review_id, {words("review_text")} AS spoken, count(*) OVER (PARTITION BY bank_id) AS bank_reviews
    FROM ({reviews_sql})
), kept AS (
    FROM (SELECT bank_id, review_id, bank_reviews, unnest(spoken) AS word, generate_subscripts(spoken, 1) AS place
        FROM texts)
    WHERE word NOT IN (SELECT unnest({words("keyword")}) FROM review_lexicon WHERE list_kind = 'stop')
)
SELECT bank_id, review_id, bank_reviews, term, count(*) AS uses, count(*) OVER (PARTITION BY bank_id, term) AS reviews
FROM (
    SELECT *, word AS term FROM kept
    UNION ALL SELECT *, word || ' ' || lead(word) OVER (PARTITION BY review_id ORDER BY place) FROM kept
) WHERE term IS NOT NULL GROUP BY 1, 2, 3, 4"""


def _top_terms_sql(reviews_sql: str) -> str:
    return f"""
SELECT bank_id, term, row_number() OVER (PARTITION BY bank_id ORDER BY round(score, 9) DESC, term)::INT AS term_rank,
    reviews, score
FROM (
    SELECT bank_id, term, reviews, sum(unit_weight) / bank_reviews AS score
    FROM (
        SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY review_id)) AS unit_weight
        FROM (SELECT *, uses * (ln((1 + bank_reviews) / (1 + reviews)) + 1) AS weight FROM ({_term_counts_sql(reviews_sql)}))
    ) GROUP BY bank_id, term, reviews, bank_reviews
) QUALIFY term_rank <= 20
"""


TOP_TERMS = _top_terms_sql(_STORED_REVIEWS)
TOP_NEGATIVE_TERMS = _top_terms_sql(_NEGATIVE_REVIEWS)

EXACT_COMPLAINT_TERMS = f"""
SELECT DISTINCT bank_id, term, reviews, bank_reviews AS negative_reviews FROM ({_term_counts_sql(_NEGATIVE_REVIEWS)})
"""
