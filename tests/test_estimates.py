"""Check that approximate reports match exact results within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from ledgerlens.operators import keywords
from ledgerlens.operators.sketches import customer_variety, monthly_audit
from ledgerlens.queries import (
    customers,
    customers_sql,
    evaluation,
    evaluation_sql,
    insights,
    insights_sql,
    modelling,
    modelling_sql,
    transactions,
    transactions_sql,
)
from ledgerlens.schema import NUMERIC_PREDICTORS
from ledgerlens.sources.tables import read_table
from tests.builders import make_payment, make_payments_df
from tests.compare import assert_same, index_by_key, run_sql


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def pair_by_key(estimated, exact, *keys):
    estimated, exact = index_by_key(estimated, *keys), index_by_key(exact, *keys)
    assert estimated.keys() == exact.keys()
    return [(estimated[key], exact[key]) for key in exact]


def test_customer_variety(spark, folder):
    exact = run_sql(customers_sql.CUSTOMER_PROFILES, folder)
    for actual, expected in pair_by_key(
        customers.customer_variety_approx(spark, folder), exact, "customer_id"
    ):
        assert actual["transaction_count"] == expected["transaction_count"]
        for column in ("unique_products", "active_days"):
            assert actual[column] == pytest.approx(
                expected[column], rel=0.05, abs=min(expected[column], 1)
            )


def test_customer_variety_with_high_cardinality(spark):
    payments_df = (
        make_payments_df(spark, make_payment())
        .drop("product_id")
        .selectExpr("*", "explode(sequence(1, 100000)) AS product_id")
    )
    assert customer_variety(
        payments_df.repartition(4)
    ).first().unique_products == pytest.approx(100_000, rel=0.03)


@pytest.mark.parametrize("estimate", [customer_variety, monthly_audit])
@pytest.mark.parametrize("values", [1_000, 1_600, 30_000])
def test_estimates_are_invariant_to_duplicates_and_row_order(spark, estimate, values):
    df = make_payments_df(spark, make_payment()).withColumn(
        "product_id", expr(f"explode(sequence(1, {values}))")
    )
    df = df.withColumn("transaction_id", col("product_id"))
    exact_count_columns = ("transaction_count", "row_count")
    assert_same(
        estimate(df.union(df).repartition(5)).drop(*exact_count_columns),
        estimate(df).drop(*exact_count_columns),
    )


def test_monthly_audit(spark, folder):
    exact = run_sql(transactions_sql.EXACT_MONTHLY_AUDIT, folder)
    for actual, expected in pair_by_key(
        transactions.transaction_audit_approx(spark, folder), exact, "month_start"
    ):
        assert actual["row_count"] == expected["row_count"]
        for column in ("customers", "transaction_ids", "customers_to_date"):
            assert actual[column] == pytest.approx(expected[column], rel=0.05, abs=2)


def test_approximate_medians(spark, folder):
    features_pdf = run_sql(modelling_sql.MODEL_FRAME, folder).to_pandas()
    medians = index_by_key(modelling.impute_median_approx(spark, folder), "feature")
    assert set(medians) == set(NUMERIC_PREDICTORS)
    for feature, row in medians.items():
        values = features_pdf[feature].dropna()
        assert (row["value_rows"], row["missing_rows"]) == (
            len(values),
            len(features_pdf) - len(values),
        )
        assert (
            max(np.sum(values < row["fill_value"]), np.sum(values > row["fill_value"]))
            <= 0.501 * len(values) + 1
        )


def test_approximate_auc(spark, folder):
    exact = run_sql(evaluation_sql.LOGGED_AUC_WITH_DUPLICATES, folder)
    for actual, expected in pair_by_key(
        evaluation.roc_auc_approx(spark, folder), exact, "training_id", "model_family"
    ):
        assert actual == {
            **expected,
            "roc_auc": pytest.approx(expected["roc_auc"], abs=0.002),
        }


def test_complaint_terms(spark, folder):
    estimated = index_by_key(
        insights.complaint_terms_approx(spark, folder), "bank_id", "term"
    )
    exact = index_by_key(
        run_sql(insights_sql.EXACT_COMPLAINT_TERMS, folder), "bank_id", "term"
    )
    assert {
        key
        for key, row in exact.items()
        if row["reviews"] >= 0.02 * row["negative_reviews"]
    } <= set(estimated)
    for key, row in estimated.items():
        assert row["negative_reviews"] == exact[key]["negative_reviews"]
        assert exact[key]["reviews"] >= 0.01 * row["negative_reviews"]
        assert (
            abs(row["reviews"] - exact[key]["reviews"])
            <= 0.01 * row["negative_reviews"]
        )


@pytest.mark.parametrize("cells", [keywords.SKETCH_CELLS, 7])
def test_common_terms_with_large_vocabulary_and_long_review(
    spark, small_dir, monkeypatch, cells
):
    monkeypatch.setattr(keywords, "SKETCH_CELLS", cells)
    text_expr = "concat('u', id, if(id % 50 = 0, ' common ', ' '), 'v', id, if(id % 101 = 0, ' rare', ''))"
    reviews_df = spark.range(20_000, numPartitions=6).selectExpr(
        "1 AS bank_id", "id AS review_id", f"{text_expr} AS review_text"
    )
    long_review_df = spark.range(1).selectExpr(
        "2", "-1", "array_join(sequence(1, 3000), ' ')"
    )
    terms = keywords.common_terms(
        reviews_df.union(long_review_df), read_table(spark, small_dir, "review_lexicon")
    ).collect()
    assert [row for row in terms if row.bank_id == 1] == [(1, "common", 400, 20_000)]
    assert [row[2:] for row in terms if row.bank_id == 2] == [(1, 1)] * (3000 + 2999)
