import json
import math

import pytest
from ledgerlens.ml.scoring import compare_with_champion
from ledgerlens.queries import modelling, scoring
from ledgerlens.queries.customers import proxy_target_job
from ledgerlens.queries.customers_sql import DELIVERED_PROFILES
from ledgerlens.sources.scratch import materialize
from ledgerlens.sources.tables import read_table
from tests.brute_force import compute_auc
from tests.builders import make_modelling_df, table
from tests.compare import assert_same, index_by_key, collect_records, run_sql


@pytest.fixture(scope="module")
def customers(spark):
    return materialize(make_modelling_df(spark).coalesce(1))


def test_full_grid_search_returns_one_ranked_row_per_model_family(spark, odd_dir):
    rows = collect_records(modelling.train_and_select(spark, odd_dir))
    expected_sizes = (
        modelling.training_summary(spark, odd_dir).drop("customers").first().asDict()
    )
    assert {row["model_family"] for row in rows} == {
        "logistic_regression",
        "random_forest",
    }
    assert [row["model_rank"] for row in rows] == [1, 2]
    for row in rows:
        assert {name: row[name] for name in expected_sizes} == expected_sizes
        assert min(row["cv_roc_auc"], row["roc_auc"]) > 0.7


def test_model_trained_on_raw_payments_predicts_held_out_labels(spark, odd_dir):
    scores_df = scoring.risk_end_to_end(spark, odd_dir)
    labels_df = proxy_target_job(spark, odd_dir).withColumnRenamed(
        "is_high_risk", "proxy_label"
    )
    assert_same(
        scores_df.select(scores_df.columns[:3]), labels_df.select(scores_df.columns[:3])
    )
    test_rows = collect_records(scores_df.filter("split_name = 'test'"))
    assert (
        compute_auc(
            [row["proxy_label"] for row in test_rows],
            [row["risk_probability"] for row in test_rows],
        )
        >= 0.9
    )


def test_job_labels_trains_and_scores_from_feature_file_only(spark, data_dir):
    scores = index_by_key(
        scoring.feature_file_training_job(spark, data_dir), "customer_id"
    )
    profiles = index_by_key(run_sql(DELIVERED_PROFILES, data_dir), "customer_id")
    latest_date = max(
        profile["last_transaction"] for profile in profiles.values()
    ).date()
    assert scores.keys() == profiles.keys()
    for customer_id, row in scores.items():
        assert (
            None not in row.values()
            and row["frequency"] == profiles[customer_id]["transaction_count"]
        )
        assert (
            row["recency"]
            == (latest_date - profiles[customer_id]["last_transaction"].date()).days + 1
        )
    test_rows = [row for row in scores.values() if row["split_name"] == "test"]
    assert (
        compute_auc(
            [row["proxy_label"] for row in test_rows],
            [row["risk_probability"] for row in test_rows],
        )
        >= 0.9
    )
