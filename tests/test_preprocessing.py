import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from ledgerlens.ml.preprocessing import (
    EvidenceEncoder,
    EvidenceModel,
    MedianScaler,
    fill_most_frequent,
)
from ledgerlens.queries import modelling
from tests.brute_force import build_feature_matrix
from tests.builders import table
from tests.compare import assert_same, index_by_key, collect_records

LN_5 = math.log(5)


@pytest.fixture
def categories(spark):
    return table(
        spark,
        "category string, label int",
        [("a", 0), ("a", 0), ("b", 0), ("b", 1), ("c", 1), ("c", 1)],
    )


def encode_woe(spark, model, values) -> list[float]:
    df = table(spark, "category string", [(value,) for value in values])
    return [row.woe_category for row in model.transform(df).collect()]


def test_woe_encodes_seen_and_unseen_categories(spark, categories):
    model = EvidenceEncoder(["category"], "label").fit(categories)
    assert encode_woe(
        spark, model, ["a", "b", "c", "unknown", "A", None]
    ) == pytest.approx([LN_5, 0, -LN_5, 0, 0, 0])


def test_unsmoothed_woe_is_clipped(spark, categories):
    model = EvidenceEncoder(["category"], "label", smoothing=0, unknown_value=-1).fit(
        categories
    )
    assert encode_woe(spark, model, ["a", "b", "c", "d"]) == [20, 0, -20, -1]


@pytest.mark.parametrize("label", ["1", "label * 2", "if(category = 'b', NULL, label)"])
def test_woe_requires_binary_label(categories, label):
    with pytest.raises(ValueError, match="both 0 and 1"):
        EvidenceEncoder(["category"], "label").fit(
            categories.selectExpr("category", f"{label} AS label")
        )


def test_woe_transform_raises_before_fit(categories):
    with pytest.raises(RuntimeError, match="fit"):
        EvidenceModel().transform(categories)


def test_stages_transform_and_persist_in_mllib_pipeline(spark, tmp_path):
    rows = [(1.0, "a", 0), (2.0, "a", 0), (math.nan, "b", 1), (4.0, "b", 1)]
    df = table(spark, "number double, category string, label int", rows)
    model = Pipeline(
        stages=[MedianScaler(["number"]), EvidenceEncoder(["category"], "label")]
    ).fit(df)
    features = model.transform(df).select("scaled_number", "woe_category").collect()
    expected = [
        (-1.147079, LN_5),
        (-0.229416, LN_5),
        (-0.229416, -LN_5),
        (1.605910, -LN_5),
    ]
    assert np.array(features) == pytest.approx(np.array(expected), abs=1e-6)
    model.save(f"{tmp_path}/model")
    assert_same(
        PipelineModel.load(f"{tmp_path}/model").transform(df),
        model.transform(df),
        tolerance=0,
    )


def test_median_scaler_handles_even_count_constant_and_all_null_columns(spark):
    df = table(
        spark,
        "even int, same double, empty double",
        [(value, 0.1, None) for value in (1, 2, 3, 4, None)],
    )
    column_stats = MedianScaler(df.columns).fit(df).summary(spark).collect()
    assert column_stats == [
        ("even", 1, 2.5, 2.5, 1.0),
        ("same", 0, 0.1, 0.1, 1.0),
        ("empty", 5, 0.0, 0.0, 1.0),
    ]


def test_mode_imputation_breaks_ties_by_smallest_value(spark):
    df = table(
        spark,
        "code int, text string, empty string",
        [(10, "10", None), (2, "2", None), (None, None, None)],
    )
    assert fill_most_frequent(df, df, df.columns).collect()[-1] == (2, "10", None)


def test_out_of_fold_preprocessing_is_fitted_on_other_folds(spark, odd_dir):
    rows_by_customer = index_by_key(
        modelling.model_frame(spark, odd_dir), "customer_id"
    )
    rows = collect_records(modelling.out_of_fold_preprocess(spark, odd_dir))
    assert len(rows) == len(rows_by_customer)
    for fold in (0, 1, 2, 3, 4, None):
        train_rows = [
            rows_by_customer[row["customer_id"]]
            for row in rows
            if row["fold"] not in (fold, None)
        ]
        holdout_rows = [row for row in rows if row["fold"] == fold]
        expected = build_feature_matrix(
            train_rows, [rows_by_customer[row["customer_id"]] for row in holdout_rows]
        )
        assert np.array(
            [list(row.values())[4:] for row in holdout_rows]
        ) == pytest.approx(expected, abs=1e-9)
