"""Test the review reports on a small synthetic dataset against hand-computed values."""

import math
from datetime import date

import pytest

from ledgerlens.operators.themes import GENERAL_THEME
from ledgerlens.queries import insights
from ledgerlens.queries import reviews as review_queries
from tests.builders import banks, make_review, reviews, table
from tests.compare import assert_rows

JANUARY, FEBRUARY, APRIL = (date(2025, month, 1) for month in (1, 2, 4))
STORED_REVIEWS = (
    "review_id string, bank_id bigint, review_text string, rating int, review_date date, "
    "model_label string, sentiment_score double",
    [
        ("r1", 1, "slow, the login", 1, date(2025, 1, 31), "NEGATIVE", 0.9),
        ("r2", 1, "Slow slow", 1, date(2025, 2, 1), "negative", 0.7),
        ("r3", 1, "slow", 5, date(2025, 4, 9), "NEGATIVE", 1.0),
        ("r4", 1, "easy login", 5, date(2025, 2, 2), "POSITIVE", 0.8),
        ("r5", 1, None, 9, None, None, None),
        ("r6", 3, "easy", 3, date(2025, 1, 5), "POSITIVE", 0.6),
    ],
)
LEXICON = (
    "keyword string, list_kind string, topic string, weight int",
    [
        ("login", "theme", "Access", 1),
        ("slow", "theme", "Speed", 1),
        ("easy", "driver", "Ease", 1),
        ("the", "stop", "stop", 0),
    ],
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the input tables: bank 1 has five reviews, bank 2 has none, and bank 3 is not in the banks table."""
    path = tmp_path_factory.mktemp("reviews")
    raw_reviews = [
        make_review("a"),
        make_review("a", " ", 1, rating=0),
        make_review("b", rating=None),
        make_review("c", app_id="other"),
    ]
    tables = {
        "banks": banks(spark),
        "stored_reviews": table(spark, *STORED_REVIEWS),
        "review_lexicon": table(spark, *LEXICON),
        "app_reviews": reviews(spark, *raw_reviews),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_rejections(spark, folder):
    assert_rows(
        review_queries.review_rejection_report(spark, folder),
        ("app.one", "empty_text", 1, 1 / 3),
        ("app.one", "invalid_rating", 1, 1 / 3),
        ("other", "unknown_app", 1, 1.0),
    )


def test_integrity(spark, folder):
    assert_rows(
        review_queries.review_integrity(spark, folder),
        *[
            (f"{column}_unique", 2, 0, True)
            for column in ("bank_id", "bank_name", "app_id")
        ],
        ("stored_id_unique", 6, 0, True),
        ("stored_bank_known", 6, 1, False),
        ("stored_rating_valid", 6, 1, False),
        ("incoming_id_unique", 4, 1, False),
        ("incoming_bank_known", 4, 1, False),
        ("incoming_rating_valid", 4, 2, False),
    )


def test_sentiment_shares(spark, folder):
    assert_rows(
        insights.sentiment_shares(spark, folder),
        (1, "negative", 3, 0.6, 0.8, 3, 0.5),
        (1, "positive", 1, 0.2, 0.8, 1, 1 / 6),
        (1, "unlabelled", 1, 0.2, 0.8, 1, 1 / 6),
        (3, "neutral", 1, 1.0, 1.0, 1, 1 / 6),
    )


def test_theme_shares(spark, folder):
    assert_rows(
        insights.theme_shares(spark, folder),
        (1, "Access", 2, 0.4, -0.05, 2, 1 / 3, -0.05),
        (1, "Speed", 2, 0.4, -0.85, 2, 1 / 3, -0.85),
        (1, GENERAL_THEME, 1, 0.2, None, 2, 1 / 3, 0.0),
        (3, GENERAL_THEME, 1, 1.0, 0.0, 2, 1 / 3, 0.0),
    )


def test_leading_issue_breaks_ties_by_name(spark, folder):
    assert_rows(insights.leading_issue(spark, folder), (1, "Access", 2, 0.4, -0.05))


def test_rating_alignment(spark, folder):
    assert_rows(
        insights.rating_alignment(spark, folder),
        (1, 1, 2, 0.0, 0.0, 1.0, -0.8),
        (1, 5, 2, 0.5, 0.0, 0.5, -0.1),
        (3, 3, 1, 0.0, 1.0, 0.0, 0.0),
    )


def test_rating_distribution(spark, folder):
    assert_rows(
        insights.rating_distribution(spark, folder),
        *[(1, rating, 2, 0.5) for rating in (1, 5)],
        *[(1, rating, 0, 0.0) for rating in (2, 3, 4)],
        *[(2, rating, 0, None) for rating in (1, 2, 3, 4, 5)],
    )


def test_monthly_sentiment(spark, folder):
    assert_rows(
        insights.monthly_sentiment(spark, folder),
        (1, JANUARY, 1, 0, 0, 1, -0.9),
        (1, FEBRUARY, 2, 1, 0, 1, 0.05),
        (1, APRIL, 1, 0, 0, 1, -1.0),
        (3, JANUARY, 1, 0, 1, 0, 0.0),
    )


def test_issue_trend_compares_with_previous_calendar_month(spark, folder):
    assert_rows(
        insights.monthly_issue_trend(spark, folder),
        (1, "Access", JANUARY, 1, 1.0, 0, None),
        (1, "Speed", FEBRUARY, 1, 0.5, 0, 0.0),
        (1, "Speed", APRIL, 1, 1.0, 0, None),
    )


def test_satisfaction_drivers(spark, folder):
    assert_rows(
        insights.satisfaction_drivers(spark, folder), (1, "Ease", 1, 1, 1.0, "easy")
    )


def test_pain_points(spark, folder):
    assert_rows(
        insights.pain_points(spark, folder),
        (1, "Speed", 1, 2, 2 / 3, -0.85, "slow"),
        (1, "Access", 2, 1, 1 / 3, -0.9, "login"),
    )


def test_negative_keywords(spark, folder):
    # "slow" is in all three reviews, so its IDF is 1. After stop word removal, it forms a bigram with "login".
    rare_idf = math.log(4 / 2) + 1
    r1_norm = math.hypot(1, rare_idf, rare_idf)
    r2_norm = math.hypot(2, rare_idf)
    assert_rows(
        insights.negative_keywords(spark, folder),
        (1, "slow", 1, 3, (1 / r1_norm + 2 / r2_norm + 1) / 3),
        (1, "login", 2, 1, rare_idf / r1_norm / 3),
        (1, "slow login", 3, 1, rare_idf / r1_norm / 3),
        (1, "slow slow", 4, 1, rare_idf / r2_norm / 3),
    )


def test_tfidf_counts_empty_reviews_and_breaks_ties_by_term(spark, folder):
    rare_idf, login_idf, slow_idf = (
        math.log(6 / (1 + doc_freq)) + 1 for doc_freq in (1, 2, 3)
    )
    r1_norm = math.hypot(slow_idf, login_idf, rare_idf)
    r2_norm = math.hypot(2 * slow_idf, rare_idf)
    r4_norm = math.hypot(rare_idf, login_idf, rare_idf)
    assert_rows(
        insights.tfidf_keywords(spark, folder),
        (1, "slow", 1, 3, (slow_idf / r1_norm + 2 * slow_idf / r2_norm + 1) / 5),
        (1, "login", 2, 2, (login_idf / r1_norm + login_idf / r4_norm) / 5),
        (1, "slow login", 3, 1, rare_idf / r1_norm / 5),
        (1, "easy", 4, 1, rare_idf / r4_norm / 5),
        (1, "easy login", 5, 1, rare_idf / r4_norm / 5),
        (1, "slow slow", 6, 1, rare_idf / r2_norm / 5),
        (3, "easy", 1, 1, 1.0),
    )
