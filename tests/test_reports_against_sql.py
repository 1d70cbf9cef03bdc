"""Compare every report that can be expressed in SQL against its DuckDB reference query."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerlens.queries import (
    customers,
    customers_sql,
    evaluation,
    evaluation_sql,
    insights,
    insights_sql,
    modelling,
    modelling_sql,
    reviews,
    reviews_sql,
    scoring,
    scoring_sql,
    transactions,
    transactions_sql,
)
from tests.compare import assert_same, run_sql
from tests.odd_tables import write_edge_case_tables

REFERENCE_QUERIES = {
    transactions.load_transactions: transactions_sql.ACCEPTED_RECORDS,
    transactions.file_validation_report: transactions_sql.FILE_OUTCOMES,
    transactions.invalid_timestamps: transactions_sql.INVALID_TIMES_BY_PROVIDER,
    transactions.duplicate_ids: transactions_sql.DUPLICATE_IDS,
    transactions.transaction_flags: transactions_sql.TRANSACTION_FLAGS,
    transactions.transaction_quarantine: transactions_sql.PAYMENT_OUTCOMES,
    customers.customer_features: customers_sql.CUSTOMER_PROFILES,
    customers.build_features_job: customers_sql.DELIVERED_PROFILES,
    customers.dominant_values: customers_sql.DOMINANT_VALUES,
    customers.feature_audit: customers_sql.PROFILE_AUDIT,
    customers.rfm_metrics: customers_sql.RFM_METRICS,
    customers.rfm_scaled: customers_sql.SCALED_RFM,
    customers.rfm_snapshots: customers_sql.RFM_SNAPSHOTS,
    modelling.model_frame: modelling_sql.MODEL_FRAME,
    modelling.binary_target_check: modelling_sql.TARGET_CHECK,
    modelling.class_weights: modelling_sql.CLASS_WEIGHTS,
    modelling.impute_median: modelling_sql.MEDIAN_IMPUTED,
    modelling.standardize_fit: modelling_sql.SCALING_TERMS,
    modelling.impute_most_frequent: modelling_sql.MODE_IMPUTED,
    modelling.woe_fit: modelling_sql.WOE_TABLE,
    modelling.information_value: modelling_sql.INFORMATION_VALUES,
    modelling.training_summary: modelling_sql.SPLIT_SIZES,
    modelling.woe_transform: modelling_sql.WOE_ENCODED,
    modelling.preprocess: modelling_sql.MODEL_INPUTS,
    modelling.preprocess_chosen_columns: modelling_sql.SELECTED_INPUTS,
    modelling.leakage_audit: modelling_sql.LABEL_LEAKAGE,
    evaluation.risk_backtest: evaluation_sql.NEXT_MONTH_LAPSES,
    evaluation.decision_threshold_job: evaluation_sql.DECISIONS_AT_MODEL_THRESHOLDS,
    evaluation.classifier_metrics: evaluation_sql.SAVED_MODEL_METRICS,
    evaluation.segment_metrics: evaluation_sql.SEGMENT_METRICS,
    evaluation.roc_auc: evaluation_sql.LOGGED_AUC,
    evaluation.roc_curve: evaluation_sql.ROC_POINTS,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_METRICS,
    evaluation.score_calibration: evaluation_sql.CALIBRATION_BANDS,
    evaluation.model_comparison: evaluation_sql.MODEL_RANKING,
    scoring.request_violations: scoring_sql.REQUEST_VIOLATIONS,
    scoring.scan_requests: scoring_sql.DECODED_REQUESTS,
    scoring.request_rejection_report: scoring_sql.REJECTIONS_BY_DAY,
    scoring.score_batch: scoring_sql.REQUEST_ANSWERS,
    scoring.unseen_categories: scoring_sql.UNSEEN_CATEGORIES,
    scoring.champion_challenger: scoring_sql.CHANGED_DECISIONS,
    scoring.score_customers: scoring_sql.CUSTOMER_SCORES,
    scoring.risk_by_segment: scoring_sql.RISK_BY_SEGMENT,
    scoring.predictor_drift: scoring_sql.PREDICTOR_DRIFT,
    scoring.risk_reasons: scoring_sql.RISK_REASONS,
    scoring.risk_score_history: scoring_sql.SCORE_HISTORY,
    reviews.review_clean: reviews_sql.CLEANED_REVIEWS,
    reviews.review_rejection_report: reviews_sql.REJECTIONS_BY_APP,
    reviews.review_sentiment: reviews_sql.WORD_WEIGHT_PREDICTIONS,
    reviews.sentiment_polarity: reviews_sql.STORED_POLARITY,
    reviews.theme_assign: reviews_sql.STORED_THEMES,
    reviews.review_integrity: reviews_sql.INTEGRITY_CHECKS,
    reviews.review_upsert: reviews_sql.MERGED_REVIEWS,
    reviews.review_analysis_job: reviews_sql.ANALYSED_REVIEWS,
    reviews.review_load_job: reviews_sql.LOADED_REVIEWS,
    reviews.review_end_to_end: insights_sql.BANK_COMPARISON_AFTER_LOAD,
    insights.sentiment_shares: insights_sql.SENTIMENT_SHARES,
    insights.theme_shares: insights_sql.THEME_SHARES,
    insights.leading_issue: insights_sql.LEADING_ISSUES,
    insights.rating_alignment: insights_sql.RATING_ALIGNMENT,
    insights.bank_scorecard: insights_sql.BANK_SCORECARD,
    insights.rating_distribution: insights_sql.RATING_DISTRIBUTION,
    insights.monthly_sentiment: insights_sql.MONTHLY_SENTIMENT,
    insights.monthly_issue_trend: insights_sql.MONTHLY_COMPLAINTS,
    insights.satisfaction_drivers: insights_sql.SATISFACTION_DRIVERS,
    insights.pain_points: insights_sql.PAIN_POINTS,
    insights.tfidf_keywords: insights_sql.TOP_TERMS,
    insights.negative_keywords: insights_sql.TOP_NEGATIVE_TERMS,
    insights.review_insights_job: insights_sql.BANK_COMPARISON,
}
JOBS_WITH_SIDE_TABLES = (
    transactions.load_transactions,
    transactions.transaction_quarantine,
    modelling.preprocess,
    scoring.score_batch,
    reviews.review_clean,
    reviews.review_sentiment,
    reviews.theme_assign,
    insights.tfidf_keywords,
)


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory):
    """Return a directory holding the larger sample tables with edge-case rows added."""
    return write_edge_case_tables(data_dir, tmp_path_factory.mktemp("tables"))


@pytest.mark.parametrize("report", REFERENCE_QUERIES)
def test_report_matches_reference_query(spark, folder, report):
    assert_same(report(spark, folder), run_sql(REFERENCE_QUERIES[report], folder))


@pytest.mark.parametrize("report", JOBS_WITH_SIDE_TABLES)
def test_report_matches_reference_query_without_broadcast(
    spark, odd_dir, large_tables, report
):
    assert_same(report(spark, odd_dir), run_sql(REFERENCE_QUERIES[report], odd_dir))


@pytest.mark.parametrize(
    "report",
    [
        transactions.transaction_quarantine,
        customers.build_features_job,
        customers.feature_audit,
        customers.rfm_snapshots,
        modelling.binary_target_check,
        evaluation.roc_curve,
        scoring.score_batch,
        reviews.review_integrity,
        insights.review_insights_job,
    ],
)
def test_report_handles_empty_tables(spark, small_dir, tmp_path, report):
    for path in Path(small_dir).glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem in ("banks", "saved_models") else table.slice(0, 0),
            tmp_path / path.name,
        )
    assert_same(
        report(spark, str(tmp_path)), run_sql(REFERENCE_QUERIES[report], str(tmp_path))
    )
