"""Queries that score requests and customers with the saved models."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.ml import scoring
from ledgerlens.ml.models import RiskModel, load_model, load_models
from ledgerlens.ml.tuning import ONE_PER_FAMILY
from ledgerlens.operators import requests
from ledgerlens.operators.profiles import customer_profiles
from ledgerlens.plans import scoring as jobs
from ledgerlens.plans.features import build_features, read_feature_file
from ledgerlens.plans.risk_chain import RFM_COLUMNS, run_from_profiles, run_risk_jobs
from ledgerlens.schema import REQUEST_SCHEMA
from ledgerlens.sources.scratch import create_scratch_dir
from ledgerlens.sources.tables import repartition_small_scan, read_table, get_table_path


def request_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation errors for each scoring request."""
    return requests.decode_requests(_read_requests(spark, data_dir)).selectExpr(
        "request_id", "inline(violations)"
    )


def scan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid requests into typed predictor columns, in model order."""
    return requests.accepted_requests(_read_requests(spark, data_dir)).select(
        "request_id", *requests.FIELD_TYPES
    )


def request_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected requests by day, field and validation error."""
    return requests.rejections_by_day(_read_requests(spark, data_dir))


def export_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each customer in the modelling table as a scoring request and report whether it is valid."""
    profiles_df = read_table(spark, data_dir, "past_profiles")
    return jobs.export_requests(
        profiles_df, create_scratch_dir(spark, "requests")
    ).read_table("index")


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all requests with the champion model. Rejected requests keep their ID and have null response columns."""
    champion = _load_champion_model(spark, data_dir)
    version = jobs.score_requests(
        _read_requests(spark, data_dir), champion, create_scratch_dir(spark, "answers")
    )
    return version.read_table("answers").select(
        "request_id", "accepted", *scoring.RESPONSE_COLUMNS
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories in live requests that were absent from the champion model's training data."""
    return scoring.unseen_categories(
        _read_requests(spark, data_dir), _load_champion_model(spark, data_dir)
    )


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid requests that each challenger model classifies differently from the champion."""
    models = load_models(spark, get_table_path(data_dir, "saved_models"))
    return scoring.compare_with_champion(_read_requests(spark, data_dir), models)


def predictor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric predictor's drift between the champion model's training data and live requests."""
    return scoring.predictor_drift(
        _read_requests(spark, data_dir), _load_champion_model(spark, data_dir)
    )


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer profiles from payments and score them with the champion model."""
    profiles_df = customer_profiles(read_table(spark, data_dir, "payments"))
    version = jobs.score_customers(
        profiles_df,
        _load_champion_model(spark, data_dir),
        create_scratch_dir(spark, "scores"),
    )
    return version.read_table("scores")


def risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate high-risk customers and their spend by dominant product category and channel."""
    profiles_df = customer_profiles(read_table(spark, data_dir, "payments"))
    return scoring.risk_by_segment(profiles_df, _load_champion_model(spark, data_dir))


def risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three predictors that most increase each high-risk customer's champion score."""
    profiles_df = customer_profiles(read_table(spark, data_dir, "payments"))
    return scoring.explain_risk(profiles_df, _load_champion_model(spark, data_dir))


def risk_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's month-end champion scores, with the previous month's risk class."""
    return scoring.score_history(
        read_table(spark, data_dir, "payments"), _load_champion_model(spark, data_dir)
    )


def risk_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model from payments, using one candidate per model family, and score every customer."""
    payments_df = read_table(spark, data_dir, "payments")
    version = run_risk_jobs(
        payments_df, create_scratch_dir(spark, "risk"), "report", ONE_PER_FAMILY
    )
    return version.read_table("scores").drop(*RFM_COLUMNS)


def feature_file_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature file from the CSV deliveries, then label, train and score using only that file."""
    scratch_dir = create_scratch_dir(spark, "risk")
    features_version = build_features(
        read_table(spark, data_dir, "payment_csv_lines"), f"{scratch_dir}/features"
    )
    profiles_df = read_feature_file(spark, features_version.path("customer_features"))
    version = run_from_profiles(profiles_df, scratch_dir, "report", ONE_PER_FAMILY)
    return version.read_table("scores").drop("transaction_count", "risk_label")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "score_requests", REQUEST_SCHEMA)
    )


def _load_champion_model(spark: SparkSession, data_dir: str) -> RiskModel:
    return load_model(spark, get_table_path(data_dir, "saved_models"))
