"""Check the query plan properties that keep queries fast on large, skewed tables."""

import re

import pytest

from ledgerlens.ml.scoring import answer_requests
from ledgerlens.operators.themes import TopicMatcher, with_theme
from ledgerlens.queries import customers, evaluation, insights, modelling
from ledgerlens.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        plan_text = capsys.readouterr().out
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan_text
        )
        return plan_text

    return explain


def test_profiles_prune_columns_and_avoid_buffering_customer_rows(
    spark, small_dir, plan
):
    plan_text = plan(customers.customer_features(spark, small_dir))
    assert not re.search(
        r"memo|received_at|collect_|mode\(|Window|SinglePartition", plan_text
    )
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan_text
    assert plan_text.count("RLIKE") == plan_text.count("ReadSchema")


def test_scoring_and_theme_matching_do_not_shuffle(spark, small_dir, champion, plan):
    scoring_plan = plan(
        answer_requests(read_table(spark, small_dir, "score_requests"), champion).where(
            "accepted"
        )
    )
    assert "Exchange" not in scoring_plan
    assert scoring_plan.count("from_json(") == 1
    matcher = TopicMatcher(read_table(spark, small_dir, "review_lexicon"))
    assert "Exchange" not in plan(
        with_theme(read_table(spark, small_dir, "stored_reviews"), matcher)
    )


def test_out_of_fold_preprocessing_uses_single_scan(spark, small_dir, plan):
    plan_text = plan(modelling.out_of_fold_preprocess(spark, small_dir))
    assert "Exchange" not in plan_text
    assert plan_text.count("ReadSchema") == 1


def test_ranking_windows_are_partitioned_by_score_range(spark, small_dir, plan):
    for report in (evaluation.roc_auc, evaluation.roc_curve):
        windows = re.findall(
            r"windowspecdefinition\((.*?)specifiedwindowframe",
            plan(report(spark, small_dir)),
        )
        assert windows
        assert all(
            "score_range" in window for window in windows if "probability" in window
        )


def test_top_terms_apply_partial_limit_before_shuffle_by_bank(spark, small_dir, plan):
    assert re.search(
        r"row_number\(\), 20, Partial", plan(insights.tfidf_keywords(spark, small_dir))
    )


def test_sentiment_reports_prune_review_text_column(spark, small_dir, plan):
    for report in (
        insights.sentiment_shares,
        insights.bank_scorecard,
        insights.monthly_sentiment,
    ):
        assert "review_text" not in plan(report(spark, small_dir))
