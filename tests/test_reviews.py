import math
from base64 import b64decode

import numpy as np
import pytest
from onnxruntime import InferenceSession
from tokenizers import Tokenizer

from ledgerlens.ml.pretrained import BatchedTextModel
from ledgerlens.ml.sentiment import WordWeightModel
from ledgerlens.operators import lookup
from ledgerlens.operators.reviews import ReviewValidator, upsert, with_polarity
from ledgerlens.operators.themes import (
    GENERAL_THEME,
    THEME_COLUMNS,
    TopicMatcher,
    with_theme,
)
from ledgerlens.queries.reviews import review_sentiment_pretrained, sentiment_classifier
from ledgerlens.queries.reviews_sql import STORED_POLARITY
from ledgerlens.sources.scratch import materialize
from ledgerlens.sources.tables import read_table
from tests.builders import make_timestamp, banks, make_review, reviews, table
from tests.compare import assert_same, index_by_key, collect_records, run_sql


def make_review_texts_df(spark, *texts):
    return table(spark, "review_text string", [(text,) for text in texts])


def test_clean_keeps_latest_valid_version_when_newer_versions_are_rejected(spark):
    raw_df = reviews(
        spark,
        make_review(text="oldest"),
        *[make_review(text=" \tkept \r\n", hours=1)] * 2,
        make_review(text=" \n", hours=2),
        make_review(hours=3, review_time="yesterday"),
        make_review(hours=4, rating=None),
        make_review(hours=5, app_id="app.gone"),
    )
    validator = ReviewValidator(banks(spark))
    assert validator.clean(raw_df).select("bank_id", "review_text").collect() == [
        (1, "kept ")
    ]
    reasons = [
        row.reason
        for row in validator.rejected(raw_df).orderBy("collected_at").collect()
    ]
    assert reasons == ["empty_text", "invalid_time", "invalid_rating", "unknown_app"]


@pytest.mark.parametrize(
    ("limit", "expected"), [(2, (2, "NEGATIVE", 2)), (None, (4, "POSITIVE", 1))]
)
def test_model_weights_and_max_input_length_are_configurable(spark, limit, expected):
    model = WordWeightModel(
        table(spark, "word string, weight double", [("bad", -1.0), ("best", 3.0)]),
        limit,
    )
    mixed_row, empty_row = (
        model.classify(make_review_texts_df(spark, "Bad, BAD but best", None))
        .drop("review_text")
        .collect()
    )
    assert mixed_row == (*expected[:2], pytest.approx(1 / (1 + math.exp(-expected[2]))))
    assert empty_row == (0, "POSITIVE", 0.5)


def test_batched_model_respects_batch_size_and_aligns_predictions_with_rows(spark):
    def load_model():
        def predict(batch):
            assert len(batch) <= 3
            return [len(text) / 10 for text in batch]

        return predict

    lengths = [9, 1, 5, 9, 2, 7, 3, 1]
    df = make_review_texts_df(
        spark, None, *["x" * length for length in lengths]
    ).coalesce(1)
    predictions = (
        BatchedTextModel("length", load_model, batch_size=3)
        .classify(df)
        .drop("review_text")
        .collect()
    )
    assert predictions == [
        (
            "POSITIVE" if length >= 5 else "NEGATIVE",
            pytest.approx(max(length, 10 - length) / 10),
        )
        for length in (0, *lengths)
    ]


def test_score_at_neutral_threshold_is_not_neutral(spark):
    predictions = [
        ("negative", 0.70),
        ("POSITIVE", 0.6999),
        ("POSITIVE", math.nan),
        ("MIXED", 0.5),
    ]
    labelled_df = with_polarity(
        table(spark, "model_label string, sentiment_score double", predictions)
    )
    assert [row[2:] for row in labelled_df.collect()] == [
        ("negative", -0.7),
        ("neutral", 0),
        (None, None),
        (None, None),
    ]


def test_keywords_match_whole_words_once_and_ties_break_by_theme_name(spark):
    entries = [
        ("log in", "Access", 2),
        ("LOG-IN", "Access", 3),
        ("in", "Access", 1),
        ("slow", "Speed", 4),
    ]
    lexicon = table(
        spark, "keyword string, topic string, weight int", entries
    ).selectExpr("*", "'theme' AS list_kind")
    df = make_review_texts_df(
        spark,
        "Slow, slow log... in",
        "slow login",
        "slowly",
        "filler " * 5000 + "slow",
        None,
    )
    assert with_theme(df, TopicMatcher(lexicon)).select(*THEME_COLUMNS).collect() == [
        ("Access", 4, "in, log in"),
        ("Speed", 4, "slow"),
        (GENERAL_THEME, 0, ""),
        ("Speed", 4, "slow"),
        (GENERAL_THEME, 0, ""),
    ]


def test_upsert_records_merge_action_and_is_idempotent(spark):
    stored_rows = [
        (key, None, make_timestamp(0), make_timestamp(5))
        for key in ("kept", "unchanged", "updated", "stale")
    ]
    incoming_rows = [
        ("inserted", "x", make_timestamp(1)),
        ("unchanged", None, make_timestamp(9)),
        ("updated", "x", make_timestamp(6)),
        ("stale", "x", make_timestamp(5)),
    ]
    stored_df = table(
        spark,
        "key string, text string, created_at timestamp, updated_at timestamp",
        stored_rows,
    )
    incoming_df = table(spark, "key string, text string, seen timestamp", incoming_rows)
    merged_df = upsert(stored_df, incoming_df, "key", ["text"], "seen")
    assert all(
        key == row["merge_action"]
        for key, row in index_by_key(merged_df, "key").items()
    )
    rerun_df = upsert(merged_df, incoming_df, "key", ["text"], "seen")
    assert_same(rerun_df.drop("merge_action"), merged_df.drop("merge_action"))
    assert rerun_df.filter("merge_action IN ('inserted', 'updated')").isEmpty()


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_sentiment_classifier_meets_minimum_accuracy_on_test_split(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    rows = collect_records(sentiment_classifier(spark, input_dir))
    assert (
        len(rows)
        == run_sql(
            f"FROM ({STORED_POLARITY}) WHERE sentiment_label IS NOT NULL", input_dir
        ).num_rows
    )
    assert all(0.5 <= row["confidence"] <= 1 for row in rows)
    test_rows = [row for row in rows if row["split_name"] == "test"]
    assert len(test_rows) == math.ceil(len(rows) / 5)
    assert sum(
        row["predicted_label"] == row["true_label"] for row in test_rows
    ) >= 0.8 * len(test_rows)


def test_pretrained_model_matches_unbatched_inference_and_agrees_with_ratings(
    spark, small_dir, odd_dir
):
    model = read_table(spark, small_dir, "language_model").first()
    tokenizer = Tokenizer.from_str(model.tokenizer_json)
    onnx_session = InferenceSession(b64decode(model.network_base64))
    predictions = index_by_key(
        review_sentiment_pretrained(spark, odd_dir), "review_id", "collected_at"
    )
    agreements = []
    raw_reviews = index_by_key(
        read_table(spark, odd_dir, "app_reviews").distinct(),
        "review_id",
        "collected_at",
    )
    assert predictions.keys() == raw_reviews.keys()
    for key, row in raw_reviews.items():
        *token_ids, end_token_id = tokenizer.encode(row["review_text"] or "").ids
        token_ids = np.array([[*token_ids[: model.max_tokens - 1], end_token_id]])
        neg_logit, pos_logit = onnx_session.run(
            None, {"input_ids": token_ids, "attention_mask": np.ones_like(token_ids)}
        )[0][0]
        assert predictions[key]["model_label"] == (
            "POSITIVE" if pos_logit >= neg_logit else "NEGATIVE"
        )
        assert predictions[key]["sentiment_score"] == pytest.approx(
            1 / (1 + math.exp(-abs(pos_logit - neg_logit))), abs=1e-4
        )
        agreements += [(pos_logit > neg_logit) == (row["rating"] == 5)] * (
            row["rating"] in (1, 5)
        )
    assert np.mean(agreements) > 0.75


def test_large_vocabulary_join_tokenises_only_once(spark, large_tables, monkeypatch):
    model = WordWeightModel(
        table(spark, "word string, weight double", [("good", 1.0), ("bad", -3.0)])
    )
    materialized_dfs = []
    monkeypatch.setattr(
        lookup, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    predictions_df = model.classify(
        materialize(make_review_texts_df(spark, "Good, good BAD", "good", None))
    )
    assert dict(predictions_df.select("words_read", "model_label").collect()) == {
        0: "POSITIVE",
        1: "POSITIVE",
        3: "NEGATIVE",
    }
    plans = [
        df._jdf.queryExecution().optimizedPlan().toString()
        for df in (*materialized_dfs, predictions_df)
    ]
    assert sum(plan.count("regexp_replace") for plan in plans) == 1
