import json
import math
import random

import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import concat, expr, lit, transform, when

from ledgerlens.ml.models import RiskModel, UnusableModelError, load_linear_models
from ledgerlens.ml.scoring import RESPONSE_COLUMNS, answer_requests
from ledgerlens.operators.requests import FIELD_TYPES, decode_requests
from ledgerlens.plans.scoring import export_requests, score_requests
from ledgerlens.sources.tables import read_request_lines, read_table
from tests.brute_force import find_request_violations
from tests.builders import request_body, table
from tests.compare import index_by_key, collect_records

VALID_BODY = request_body()
MALFORMED_VIOLATIONS = {("", "malformed")}
# Synthetic request bodies, most intentionally invalid, each mapped to its full set of violations.
EXPECTED_VIOLATIONS = {
    VALID_BODY: set(),
    f" \n{VALID_BODY}\t": set(),
    request_body(
        "customer_id", dominant_channel="", debit_ratio=1, average_transaction_hour=23
    ): set(),
    request_body(
        customer_id=None,
        active_days="1.5e1",
        dominant_pricing_strategy="2",
        debit_ratio=-0.0,
    ): set(),
    request_body(
        minimum_signed_amount=-1e300,
        active_days=10**30,
        dominant_pricing_strategy=-(2.0**31),
    ): set(),
    **dict.fromkeys(
        [
            None,
            "",
            "null",
            "7",
            '"text"',
            "[]",
            f"[{VALID_BODY}]",
            VALID_BODY[:-1],
            VALID_BODY[:-1] + ",}",
        ],
        MALFORMED_VIOLATIONS,
    ),
    **dict.fromkeys(
        [
            VALID_BODY + "x",
            VALID_BODY * 2,
            f"{VALID_BODY},{VALID_BODY}",
            VALID_BODY + "]",
            VALID_BODY + ',{"end_mark":"1"}]',
        ],
        MALFORMED_VIOLATIONS,
    ),
    **dict.fromkeys(
        [VALID_BODY.replace('"', "'"), request_body(active_days=math.nan), "[" * 5000],
        MALFORMED_VIOLATIONS,
    ),
    request_body(debit_ratio=1.5, active_days=-1): {
        ("debit_ratio", "out_of_range"),
        ("active_days", "out_of_range"),
    },
    request_body("active_days", dominant_channel=None): {
        ("active_days", "missing"),
        ("dominant_channel", "missing"),
    },
    request_body("active_days", Active_Days=1): {
        ("active_days", "missing"),
        ("Active_Days", "unknown"),
    },
    request_body(end_mark=None, **{"": {"a": [1]}}): {
        ("end_mark", "unknown"),
        ("", "unknown"),
    },
    VALID_BODY.replace('"active_days": 0.5', '"active_days": 1e999'): {
        ("active_days", "wrong_type")
    },
    **{
        request_body(**{name: value}): {(name, "wrong_type")}
        for name, values in {
            "debit_ratio": [
                "",
                "NaN",
                "-Infinity",
                "1e999",
                "1,5",
                "1d",
                "0x1",
                [1],
                {"v": 1},
            ],
            "dominant_pricing_strategy": [2.5, "2.5", 2**31, "two"],
            "dominant_channel": [5, ["app"], {"a": "b"}],
            "customer_id": [5],
        }.items()
        for value in values
    },
}


def make_request_bodies_df(spark, *bodies):
    return table(spark, "request_body string", [(body,) for body in bodies])


def make_constant_model(probability: float) -> RiskModel:
    stub = SQLTransformer(
        statement=f"SELECT *, {probability}D AS probability FROM __THIS__"
    )
    return RiskModel.describe(stub, "constant")


def test_decode_reports_all_violations(spark):
    decoded = (
        decode_requests(make_request_bodies_df(spark, *EXPECTED_VIOLATIONS))
        .select("request_body", "violations")
        .collect()
    )
    assert {
        body: set(violations) for body, violations in decoded
    } == EXPECTED_VIOLATIONS


def test_decode_matches_strict_parser_on_fuzzed_bodies(spark):
    # Fuzz the parser with randomly corrupted synthetic requests.
    rng = random.Random(2)
    fragments = [
        *'{}[]",:\\ \t\n\x00-+.e09é',
        "",
        "null",
        "[]",
        '"x":1,',
        "\\u0041",
        "/**/",
        "1e999",
        "9" * 50,
    ]
    fuzzed_bodies = set()
    for _ in range(5_000):
        body = rng.choice(
            [VALID_BODY, request_body(active_days="1.5", customer_id=["c"])]
        )
        for _ in range(rng.randint(1, 2)):
            position = rng.choice(
                [
                    index
                    for index, character in enumerate(body + " ")
                    if not character.isalpha()
                ]
            )
            body = (
                body[:position]
                + rng.choice(fragments)
                + body[position + rng.randrange(3) :]
            )
        fuzzed_bodies.add(body)
    for body, violations in (
        decode_requests(make_request_bodies_df(spark, *fuzzed_bodies))
        .select("request_body", "violations")
        .collect()
    ):
        assert set(violations) == find_request_violations(body), body


def test_decode_casts_numeric_fields_and_preserves_strings(spark):
    body = request_body(
        active_days="1.5",
        dominant_pricing_strategy=2.0,
        dominant_channel=' "É\n',
        debit_ratio=0.1 + 0.2,
    )
    row = decode_requests(make_request_bodies_df(spark, body)).first()
    actual = (
        row.active_days,
        row.dominant_pricing_strategy,
        row.dominant_channel,
        row.debit_ratio,
    )
    assert actual == (1.5, 2, ' "É\n', 0.1 + 0.2)


@pytest.mark.parametrize(
    ("probability", "decision"),
    [
        (0.8, (0.8, 1, "high_risk")),
        (0.5, (0.5, 1, "high_risk")),
        (0.4999996, (0.5, 0, "lower_risk")),
    ],
)
def test_predicted_class_uses_unrounded_probability(spark, probability, decision):
    requests_df = make_request_bodies_df(
        spark, VALID_BODY, request_body(debit_ratio=1.5)
    )
    answered, rejected = (
        answer_requests(requests_df, make_constant_model(probability))
        .select(*RESPONSE_COLUMNS)
        .collect()
    )
    assert answered == ("c1", *decision, 0.5, "customer-risk")
    assert set(rejected) == {None}


def test_decode_does_not_raise_on_pathological_bodies(spark):
    # Synthetic requests that exercise the parser's limits.
    values = [
        '{"a":1,"a":2}',
        "[" * 3000 + "]" * 3000,
        "9" * 5000,
        "1e99999999999",
        '"\\ud800"',
        "true",
    ]
    bodies = [
        VALID_BODY.replace(old, value) for value in values for old in ('"app"', "0.5")
    ]
    bodies.append(VALID_BODY[:-1] + ", " + VALID_BODY[1:])
    assert len(
        decode_requests(make_request_bodies_df(spark, *bodies)).collect()
    ) == len(bodies)


def test_extreme_values_produce_valid_probability(spark, champion):
    extreme_values = dict.fromkeys(
        ("unique_channels", "unique_providers", "active_days", "unique_products"),
        1.7e308,
    )
    assert (
        0
        <= answer_requests(
            make_request_bodies_df(spark, request_body(**extreme_values)), champion
        )
        .first()
        .risk_probability
        <= 1
    )


@pytest.mark.parametrize(
    "damage",
    [
        {"model_alias": "upper(model_alias)"},
        {"intercept": "double('nan')"},
        {"numeric_terms": "slice(numeric_terms, 2, 18)"},
        {"numeric_terms": "array_append(numeric_terms, numeric_terms[0])"},
        {"category_terms": "array_append(category_terms, NULL)"},
        {"numeric_terms": lambda term: term.withField("spread", lit(0.0))},
        {
            "numeric_terms": lambda term: term.withField(
                "center", lit(None).cast("double")
            )
        },
        {
            "category_terms": lambda term: term.withField(
                "woes", concat(term.woes, term.woes)
            )
        },
        {
            "category_terms": lambda term: term.withField(
                "woes", when(lit(False), term.woes)
            )
        },
    ],
)
def test_load_rejects_missing_or_corrupt_models(spark, small_dir, damage):
    changes = {
        name: transform(name, mutation) if callable(mutation) else expr(mutation)
        for name, mutation in damage.items()
    }
    with pytest.raises(UnusableModelError, match="champion"):
        load_linear_models(
            read_table(spark, small_dir, "saved_models").withColumns(changes),
            ["champion"],
        )


def test_exported_requests_match_profiles_and_accepted_flag_matches_scoring(
    spark, odd_dir, champion, tmp_path
):
    profiles_df = read_table(spark, odd_dir, "past_profiles")
    index = index_by_key(
        export_requests(profiles_df, f"{tmp_path}/export").read_table("index"),
        "customer_id",
    )
    for profile in collect_records(profiles_df):
        fields = {name: profile[name] for name in FIELD_TYPES}
        non_finite_fields = [
            name
            for name, value in fields.items()
            if isinstance(value, float) and not math.isfinite(value)
        ]
        assert json.loads(
            index[profile["customer_id"]]["request_body"]
        ) == fields | dict.fromkeys(non_finite_fields)

    requests_df = read_request_lines(spark, f"{tmp_path}/export/requests")
    responses = collect_records(
        score_requests(requests_df, champion, f"{tmp_path}/answers").read_table(
            "answers"
        )
    )
    assert {row["customer_id"] for row in responses if row["status"] == "answered"} == {
        key for key, row in index.items() if row["accepted"]
    }
    rejected = [row for row in responses if row["status"] == "rejected"]
    assert len(responses) == len(index) > len(rejected) > 0
    assert all(row["violations"] and row["request_body"] for row in rejected)
