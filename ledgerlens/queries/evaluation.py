"""Evaluation queries for saved and logged models."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.ml import scoring
from ledgerlens.ml.models import load_model, load_models
from ledgerlens.operators import metrics
from ledgerlens.plans.scoring import apply_thresholds
from ledgerlens.plans.training import compare_logged_models
from ledgerlens.sources.scratch import create_scratch_dir
from ledgerlens.sources.tables import read_table, get_table_path

THRESHOLD_OVERRIDES = {"champion": 0.8, "challenger": 0.3}
_MODEL_KEYS = ["training_id", "model_family"]


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and AUC for each saved model on labelled customers."""
    models = load_models(spark, get_table_path(data_dir, "saved_models"))
    return scoring.evaluate_models(read_table(spark, data_dir, "past_profiles"), models)


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the champion model by dominant category, channel, provider and pricing strategy."""
    champion = load_model(spark, get_table_path(data_dir, "saved_models"))
    return scoring.evaluate_segments(
        read_table(spark, data_dir, "past_profiles"), champion
    )


def risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the champion's month-end risk predictions against payment inactivity in the following month."""
    champion = load_model(spark, get_table_path(data_dir, "saved_models"))
    return scoring.backtest(read_table(spark, data_dir, "payments"), champion)


def decision_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved model's metrics and decisions with a higher champion and lower challenger threshold."""
    models = load_models(spark, get_table_path(data_dir, "saved_models"))
    thresholds = {
        alias: threshold
        for alias, threshold in THRESHOLD_OVERRIDES.items()
        if alias in models
    }
    profiles_df, requests_df = (
        read_table(spark, data_dir, name)
        for name in ("past_profiles", "score_requests")
    )
    version = apply_thresholds(
        models,
        thresholds,
        profiles_df,
        requests_df,
        create_scratch_dir(spark, "thresholds"),
    )
    return version.read_csv("comparison")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each logged model."""
    metrics_df = metrics.classification_metrics(
        _read_holdout_scores(spark, data_dir), _MODEL_KEYS, drop_copies=True
    )
    return metrics_df.select(*_MODEL_KEYS, "positives", "negatives", "roc_auc")


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each logged model's ROC AUC in a single pass, without deduplicating rows."""
    return metrics.approximate_auc(_read_holdout_scores(spark, data_dir), _MODEL_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each logged model."""
    return metrics.roc_points(
        _read_holdout_scores(spark, data_dir), _MODEL_KEYS, drop_copies=True
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's confusion matrix and metrics at thresholds from 5% to 95%."""
    return metrics.threshold_metrics(
        _read_holdout_scores(spark, data_dir).distinct(), _MODEL_KEYS
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged model's predicted probabilities with observed rates in ten calibration bins."""
    return metrics.calibration(
        _read_holdout_scores(spark, data_dir).distinct(), _MODEL_KEYS
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model families in each logged training run and flag the champion."""
    version = compare_logged_models(
        _read_holdout_scores(spark, data_dir), create_scratch_dir(spark, "comparison")
    )
    return version.read_csv("comparison")


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.usable_scores(read_table(spark, data_dir, "holdout_scores"))
