import numpy as np
import pytest
from pyspark.sql.functions import col
from ledgerlens.ml.logistic import Logistic, fit_logistic_models
from ledgerlens.ml.preprocessing import MODEL_INPUTS
from ledgerlens.operators.targets import model_frame
from ledgerlens.queries import modelling
from ledgerlens.schema import PREDICTORS
from ledgerlens.sources.scratch import materialize
from ledgerlens.sources.tables import read_table
from tests.brute_force import compute_auc, predict_logistic_probabilities
from tests.builders import make_modelling_df, table
from tests.compare import index_by_key, collect_records


def get_labels(rows: list[dict]) -> list[int]:
    return [row["is_high_risk"] for row in rows]


def test_model_frame_selects_predictors_and_validates_input(spark):
    df = make_modelling_df(spark, 30).withColumn("recency", col("is_high_risk"))
    assert model_frame(df).columns == ["customer_id", *PREDICTORS, "is_high_risk"]
    with pytest.raises(ValueError, match="columns: active_days, debit_ratio$"):
        model_frame(df.drop("debit_ratio", "active_days"))
    with pytest.raises(ValueError, match="both classes"):
        model_frame(df.filter("is_high_risk != 1"))


def test_logistic_model_matches_reference_solution(spark, odd_dir):
    rows = collect_records(read_table(spark, odd_dir, "past_profiles"))
    train_rows = [row for row in rows if row["is_high_risk"] in (0, 1)]
    predictions = index_by_key(modelling.logistic_model(spark, odd_dir), "customer_id")
    for column, balanced in (("probability", False), ("balanced_probability", True)):
        probabilities = [predictions[row["customer_id"]][column] for row in rows]
        assert probabilities == pytest.approx(
            predict_logistic_probabilities(train_rows, rows, balanced=balanced),
            abs=1e-4,
        )


def test_logistic_fit_converges_on_separable_rows_with_an_outlier(spark):
    x = np.array([-2.0, -1.0, -0.01, 0.01, 1.0, 5000.0])
    y = np.array([0, 0, 0, 1, 1, 1])
    train_df = table(
        spark, "x double, is_high_risk int", list(zip(x.tolist(), y.tolist()))
    )
    (model,) = fit_logistic_models(train_df, [Logistic(c=1000)], inputs=["x"])
    (weights,) = np.array(model.getOrDefault("weights"))
    errors = (
        np.array([row.probability for row in model.transform(train_df).collect()]) - y
    )
    assert weights + 1000 * np.array([errors @ x, errors.sum()]) == pytest.approx(
        [0, 0], abs=1e-3
    )


def test_grid_search_ranks_the_six_logistic_candidates(spark, odd_dir):
    candidates = index_by_key(
        modelling.logistic_grid_search(spark, odd_dir), "c_value", "class_weight"
    )
    assert set(candidates) == {
        (c, weight) for c in (0.1, 1.0, 10.0) for weight in ("none", "balanced")
    }
    train_count = modelling.training_summary(spark, odd_dir).first().training_rows
    for row in candidates.values():
        higher_auc_count = sum(
            other["mean_validation_auc"] > row["mean_validation_auc"]
            for other in candidates.values()
        )
        assert (row["candidate_rank"], row["training_rows"]) == (
            1 + higher_auc_count,
            train_count,
        )


def test_forest_meets_holdout_auc_threshold(spark, data_dir):
    rows_by_customer = index_by_key(
        modelling.model_frame(spark, data_dir), "customer_id"
    )
    predictions = collect_records(modelling.forest_model(spark, data_dir))
    assert len(predictions) == len(rows_by_customer)
    assert all(0 <= row["probability"] <= 1 for row in predictions)
    test_rows = [row for row in predictions if row["split_name"] == "test"]
    train_rows = [
        rows_by_customer[row["customer_id"]]
        for row in predictions
        if row["split_name"] == "train"
    ]
    logistic_auc = compute_auc(
        get_labels(test_rows),
        predict_logistic_probabilities(
            train_rows, [rows_by_customer[row["customer_id"]] for row in test_rows]
        ),
    )
    assert compute_auc(
        get_labels(test_rows), [row["probability"] for row in test_rows]
    ) >= max(0.78, logistic_auc - 0.04)


def test_reloaded_model_matches_fitted_model_predictions(spark, odd_dir):
    rows = collect_records(modelling.model_roundtrip(spark, odd_dir))
    assert len(rows) == read_table(spark, odd_dir, "past_profiles").count()
    for row in rows:
        assert 0 <= row["fitted_probability"] == row["loaded_probability"] <= 1
        assert (row["target_name"], row["threshold"], row["feature_count"]) == (
            "is_high_risk",
            0.5,
            23,
        )
