"""Test the risk reports on small synthetic datasets against hand-computed values."""

import math
from datetime import date

import pytest
from pyspark.ml import PipelineModel

from ledgerlens.ml import preprocessing, scoring
from ledgerlens.ml.leakage import audit_leakage
from ledgerlens.ml.logistic import LinearScorer
from ledgerlens.ml.models import RiskModel
from ledgerlens.operators.profiles import dominant_values
from ledgerlens.operators.requests import rejections_by_day
from ledgerlens.operators.rfm import rfm_snapshots
from ledgerlens.schema import (
    MODELLING_TYPES,
    NUMERIC_PREDICTORS,
    PREDICTORS,
    REQUEST_SCHEMA,
    to_ddl,
)
from tests.builders import (
    VALID_REQUEST,
    make_timestamp,
    make_payment,
    make_payments_df,
    request_body,
    table,
)
from tests.compare import assert_rows

FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in (2, 3, 4))


@pytest.fixture(scope="module")
def model(spark):
    """Build a model whose log odds are the mean amount, plus twice the debit ratio, plus 1 for the agent channel."""
    identity_scaling = {
        name: [{"fill_value": 0.0, "center": 0.0, "spread": 1.0}]
        for name in NUMERIC_PREDICTORS
    }
    known_categories = [
        (0, name, str(VALID_REQUEST[name]), True, 0.0)
        for name in PREDICTORS
        if name not in identity_scaling
    ]
    woe_df = table(
        spark,
        "scope int, feature string, category string, takes_nulls boolean, woe double",
        [*known_categories, (0, "dominant_channel", "agent", False, -1.0)],
    )
    weights = {
        "average_signed_amount": 1.0,
        "debit_ratio": 2.0,
        "dominant_channel": -1.0,
    }
    scorer = LinearScorer([[*(weights.get(name, 0.0) for name in PREDICTORS), 0.0]])
    stages = [
        preprocessing.MedianScalerModel(identity_scaling),
        preprocessing.EvidenceModel(woe_df),
        scorer,
    ]
    return RiskModel.describe(PipelineModel(stages), "logistic_regression")


@pytest.fixture
def history(spark):
    """Build payments for customer a in January and March (UTC), and for customer b in January and February."""
    return make_payments_df(
        spark,
        make_payment("t1", "a", time="2025-01-30", amount=1.0),
        make_payment(
            None,
            "a",
            time="2025-02-28T23:30:00-01:00",
            amount=-5.0,
            transaction_value=None,
        ),
        make_payment("t3", "b", time="2025-01-01", amount=-2.0),
        make_payment("t4", "b", time="2025-02-28", amount=-4.0),
        make_payment("t5", "b", time="never"),
    )


@pytest.fixture
def scores(spark):
    return table(
        spark,
        "is_high_risk int, probability double",
        [(1, 1.0), (1, 0.5), (0, 0.5), (0, 0.1), (1, 0.19)],
    )


def make_requests_df(spark, *bodies):
    return table(
        spark,
        REQUEST_SCHEMA,
        [
            (index, make_timestamp(12 * index), body)
            for index, body in enumerate(bodies)
        ],
    )


def customers(spark, *rows):
    columns = ("is_high_risk", "average_signed_amount", "dominant_channel")
    return table(
        spark, to_ddl(MODELLING_TYPES), [dict(zip(columns, row)) for row in rows]
    )


def test_dominant_values(spark):
    rows = [
        make_payment(pricing_strategy=strategy, channel_id=channel, provider_id=None)
        for strategy, channel in ((10, "web"), (2, "app"), (None, "web"))
    ]
    assert_rows(
        dominant_values(make_payments_df(spark, *rows)),
        ("c", "product_category", "airtime", 3, 3, 1),
        ("c", "channel_id", "web", 2, 3, 1),
        ("c", "provider_id", "missing", 0, 0, 0),
        ("c", "pricing_strategy", "2", 1, 2, 2),
    )


def test_rfm_snapshots(history):
    assert_rows(
        rfm_snapshots(history),
        ("a", FEBRUARY, 2, 1, 10.0),
        ("a", MARCH, 30, 1, 10.0),
        ("a", APRIL, 31, 1, 10.0),
        ("b", FEBRUARY, 31, 1, 10.0),
        ("b", MARCH, 1, 2, 20.0),
        ("b", APRIL, 32, 2, 20.0),
    )


def test_score_history(history, model):
    assert_rows(
        scoring.score_history(history, model),
        ("a", FEBRUARY, 1, 0.731059, 1, None),
        ("a", MARCH, 1, 0.731059, 1, 1),
        ("a", APRIL, 1, 0.268941, 0, 1),
        ("b", FEBRUARY, 1, 0.5, 1, None),
        ("b", MARCH, 2, 0.268941, 0, 1),
        ("b", APRIL, 2, 0.268941, 0, 0),
    )


def test_backtest_evaluates_only_complete_months(history, model):
    assert_rows(
        scoring.backtest(history, model),
        (FEBRUARY, 2, 1, 1, 1, 0, 0, 0.5, 0.5, 1.0, 2 / 3, 1.0),
    )


def test_segment_metrics(spark, model):
    df = customers(
        spark,
        (1, math.log(3), "app"),
        (0, 0.0, "app"),
        (1, -math.log(3), None),
        (None, 9.0, "app"),
    )
    assert_rows(
        scoring.evaluate_segments(df, model)
        .filter("feature = 'dominant_channel'")
        .drop("feature"),
        ("app", 2, 1, 0.625, 0.5, 0.5, 1.0, 2 / 3, 1.0),
        ("__missing__", 1, 1, 0.25, 0.0, 0.0, 0.0, 0.0, None),
    )


def test_unseen_categories(spark, model):
    unseen_body = request_body(dominant_channel="App")
    invalid_body = request_body("active_days", dominant_channel="fax")
    unseen_df = scoring.unseen_categories(
        make_requests_df(spark, unseen_body, request_body(), invalid_body, unseen_body),
        model,
    )
    assert_rows(
        unseen_df,
        ("dominant_channel", "App", 2, 2 / 3, make_timestamp(0), make_timestamp(36)),
    )


def test_predictor_drift_clips_outliers(spark, model):
    bodies = [
        request_body(average_signed_amount=amount) for amount in (-2, 0, 2, 1e200)
    ]
    drift_df = scoring.predictor_drift(make_requests_df(spark, *bodies, None), model)
    assert_rows(
        drift_df.filter("feature IN ('average_signed_amount', 'debit_ratio')"),
        ("average_signed_amount", 4, 25.0, math.sqrt(10008 / 4 - 25**2), 0.25, 1.0),
        ("debit_ratio", 4, 0.5, 0.0, 0.0, 0.5),
    )


def test_explain_risk(spark, model):
    columns = (
        "customer_id",
        "average_signed_amount",
        "debit_ratio",
        "dominant_channel",
    )
    rows = [
        ("tied", 1.0, 1.0, "agent"),
        ("offset", -0.5, None, "agent"),
        ("safe", -3.0, 1.0, "app"),
    ]
    assert_rows(
        scoring.explain_risk(
            table(
                spark,
                to_ddl(MODELLING_TYPES),
                [dict(zip(columns, row)) for row in rows],
            ),
            model,
            top=2,
        ),
        ("tied", 1, "debit_ratio", 2.0),
        ("tied", 2, "average_signed_amount", 1.0),
        ("offset", 1, "dominant_channel", 1.0),
    )


def test_information_value(spark):
    # After smoothing, the category proportions are 5/6 and 1/6 in one class, and 1/4 and 3/4 in the other.
    df = table(spark, "is_high_risk int, kind string", [(1, "x"), (1, "x"), (0, None)])
    woe_df = preprocessing.EvidenceEncoder(["kind"]).evidence(df)
    assert_rows(
        preprocessing.information_value(woe_df), ("kind", 2, 7 / 12 * math.log(15))
    )


def test_preprocessor_accepts_custom_columns_and_validates_input(spark):
    df = table(
        spark,
        "is_high_risk int, size long, kind string",
        [(1, 1, "x"), (1, None, None), (0, 5, "y")],
    )
    preprocessor = preprocessing.fit_preprocessor(
        df, numeric=["size"], categorical=["kind"]
    )
    assert_rows(
        preprocessor.transform(df).select("scaled_size", "woe_kind"),
        (-math.sqrt(1.5), math.log(0.3)),
        (0.0, math.log(0.3)),
        (math.sqrt(1.5), math.log(4.5)),
    )
    with pytest.raises(ValueError, match="columns: absent$"):
        preprocessing.fit_preprocessor(df, numeric=["absent"], categorical=[])
    with pytest.raises(ValueError, match="both 0 and 1"):
        preprocessing.fit_preprocessor(
            df.filter("is_high_risk = 1"), numeric=["size"], categorical=[]
        )


def test_request_rejections(spark):
    body_with_two_violations = request_body("active_days", debit_ratio=1.5)
    assert_rows(
        rejections_by_day(
            make_requests_df(spark, body_with_two_violations, request_body(), None)
        ),
        (date(2025, 3, 1), "active_days", "missing", 1, 2, 1, 0.5),
        (date(2025, 3, 1), "debit_ratio", "out_of_range", 1, 2, 1, 0.5),
        (date(2025, 3, 2), "", "malformed", 1, 1, 1, 1.0),
    )


def test_leakage_audit(spark):
    # The missing active_days value is imputed as 5, so that column's ranks are 4, 2.5, 2.5 and 1.
    columns = ("customer_id", "is_high_risk", "recency", "active_days")
    rows = [
        ("a", 0, 1, 9.0),
        ("b", 0, 2, math.nan),
        ("c", 1, 30, 5.0),
        ("d", 1, 400, 1.0),
        ("e", None, 0, 0.0),
    ]
    schema = f"{to_ddl(MODELLING_TYPES)}, recency long, transaction_count long, total_transaction_value double"
    audit_df = audit_leakage(
        table(spark, schema, [dict(zip(columns, row)) for row in rows])
    )
    assert audit_df.count() == 22
    assert_rows(
        audit_df.filter("column_name IN ('recency', 'active_days', 'debit_ratio')"),
        ("recency", False, 1.0, 1.0, None, None),
        ("active_days", True, 0.125, -4.5 / math.sqrt(5 * 4.5), None, None),
        ("debit_ratio", True, 0.5, None, None, None),
    )
