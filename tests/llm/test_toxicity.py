import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm.ordinal import SparseRows, fit_cumulative_link, level_probabilities
from ledgerlens.llm.toxicity import (
    TrainingConfig,
    fit_to_flags,
    fit_to_grades,
    score_toxicity,
)
from ledgerlens.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_valid_documents,
    generate_words,
    table,
    build_rows_with_edge_cases,
)

# Made-up insults, ordered by increasing severity.
INSULTS = ["blorp", "snarg", "krunt"]


def generate_graded_text(rng, grade):
    words = generate_words(rng, rng.randint(10, 80)) + INSULTS[
        grade - 1 : grade
    ] * rng.randint(2, 3)
    return " ".join(rng.sample(words, len(words)))


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = 1.0 * (rng.random((20_000, 4)) < 0.3)
    weights = [2.0, 0.0, 1.0, 3.0]
    thresholds = [0.5, 2.0, 4.0]
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_cumulative_link(
        SparseRows(*np.nonzero(features), features[features > 0], features.shape),
        levels,
        0.1,
    )
    assert fitted[0] == pytest.approx(weights, abs=0.1) and fitted[1] == pytest.approx(
        thresholds, abs=0.1
    )


def test_level_probabilities_match_hand_computed_values():
    probabilities = level_probabilities(np.zeros(1), np.log([1 / 3, 3]))
    assert probabilities[0] == pytest.approx([0.25, 0.5, 0.25])


def test_predicts_grades_for_unseen_texts_and_edge_cases_are_non_toxic(spark):
    rng = random.Random(0)
    grades = [rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(600)]
    labels = [
        *enumerate(grades),
        (0, None),
        (1, -1),
        (None, 3),
        (10**9, 3),
        (2, grades[2]),
    ]
    model = fit_to_grades(
        documents(
            spark, enumerate(generate_graded_text(rng, grade) for grade in grades)
        ),
        table(spark, {"doc_id": pa.int64(), "grade": pa.int32()}, labels),
        TrainingConfig(max_rows=500),
    )
    expected_grades = [0, 1, 2, 3] * 10 + [3]
    rows = build_rows_with_edge_cases(
        [
            *(generate_graded_text(rng, grade) for grade in expected_grades[:-1]),
            EDGE_CASE_TEXTS[-1] + " KRUNT, krunt!" * 400,
        ]
    )
    scored_rows = (
        score_toxicity(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert [row.doc_id for row in scored_rows] == [
        doc_id for doc_id, _ in get_valid_documents(rows)
    ]
    assert [row.grade for row in scored_rows] == [
        0,
        *expected_grades,
        *[0] * len(EDGE_CASE_TEXTS),
    ]
    assert all(
        row.toxic == (row.grade > 0) and abs(row.expected_severity - row.grade) < 0.5
        for row in scored_rows
    )


def test_binary_labels_yield_severity_grades_and_accurate_held_out_predictions(
    spark, large_dir
):
    docs_df, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = fit_to_flags(docs_df, labels_df.filter("doc_id % 4 != 0"))
    test_labels_df = labels_df.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic AS truth"
    )
    predictions_df = (
        score_toxicity(docs_df, model)
        .join(test_labels_df, "doc_id")
        .selectExpr("truth", "int(toxic) AS rejected")
    )
    rejection_rates = dict(predictions_df.groupBy("truth").avg("rejected").collect())
    assert rejection_rates[1] >= 0.95 and rejection_rates[0] <= 0.005
    assert model.grades.tolist() == [0, 1, 2, 3] and np.all(
        np.diff(model.thresholds) > 0
    )


@pytest.mark.parametrize(
    "flags, toxic",
    [([], False), ([(1, 0), (2, None)], False), ([(1, 1), (2, 1)], True)],
)
def test_empty_or_single_class_labels_yield_constant_model(spark, flags, toxic):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    model = fit_to_flags(
        docs_df, table(spark, {"doc_id": pa.int64(), "toxic": pa.int32()}, flags)
    )
    assert [row.toxic for row in score_toxicity(docs_df, model).collect()] == [
        toxic,
        toxic,
    ]
    assert score_toxicity(documents(spark, []), model).count() == 0
