import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from ledgerlens.llm.language_model import SamplingConfig, score_documents
from ledgerlens.llm.pitman_yor import PitmanYor
from ledgerlens.llm.queries import language_model_scores
from ledgerlens.sources.tables import read_table
from tests.llm.corpora import (
    documents,
    get_valid_documents,
    collect_sorted_rows,
    build_rows_with_edge_cases,
)

COUNT_AND_SCORE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)
FAST_SAMPLING_OPTIONS = {"burn_in": 0, "samples": 2}


def assert_counts_and_base_scores(scored_df, rows, is_held_out):
    tokenised_docs = [
        (doc_id, [*text.encode().lower().split(), None])
        for doc_id, text in get_valid_documents(rows)
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenised_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        + (
            math.fsum(
                math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenised_docs
    ]
    assert np.array(
        collect_sorted_rows(scored_df, *COUNT_AND_SCORE_COLUMNS)
    ) == pytest.approx(np.array(expected), rel=1e-11)


def test_sampled_table_counts_match_chinese_restaurant_process():
    process = PitmanYor(0.6, 1.0)
    new_table_weight = 0.9
    weights = np.zeros(6)
    # Each customer after the first opens a new table or joins an existing one, with join weight customers - discount * tables.
    for new_table_flags in product((False, True), repeat=4):
        weight, num_tables = new_table_weight, 1
        for num_customers, is_new in enumerate(new_table_flags, 1):
            weight = weight * (
                new_table_weight if is_new else num_customers - 0.6 * num_tables
            )
            num_tables = num_tables + is_new
        weights[num_tables] += weight
    samples = process.draw_tables(
        np.full(50_000, 5), np.full(50_000, new_table_weight), np.random.default_rng(0)
    )
    assert np.bincount(samples) / len(samples) == pytest.approx(
        weights / weights.sum(), abs=0.01
    )


@pytest.mark.parametrize("pull", [0.01, 3.0, 150.0, 5000.0])
def test_samples_for_large_customer_counts_match_exact_distribution(pull):
    process = PitmanYor()
    table_counts = np.arange(601)
    log_weights = process.log_stirling(600)[600] + table_counts * math.log(pull)
    probabilities = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probabilities @ table_counts
    samples = process.draw_tables(
        np.full(20_000, 600), np.full(20_000, pull), np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(mean, rel=0.02)
    assert samples.std() == pytest.approx(
        math.sqrt(probabilities @ (table_counts - mean) ** 2), rel=0.1
    )


def test_scores_match_hand_computed_values_when_table_counts_are_deterministic(spark):
    docs_df = documents(spark, [(1, "a B"), (2, "b new")])
    scored_df = score_documents(
        docs_df,
        col("doc_id") == 2,
        SamplingConfig(process=PitmanYor(0.5, 1.0), **FAST_SAMPLING_OPTIONS),
    )
    p_unseen = (1 + 0.5 * 3) / 4 / (1 + 3)
    p_seen = 0.5 / 4 + p_unseen
    backoff = (1 + 0.5) / (1 + 1)
    expected = [
        (0.5 / 2 + backoff * p_seen) ** 3,
        backoff * p_seen * backoff * p_unseen * p_seen,
    ]
    assert [
        row.score for row in scored_df.orderBy("doc_id").collect()
    ] == pytest.approx(np.log10(expected), rel=1e-6)


@pytest.mark.parametrize("order, fan_out", [(2, 1000), (3, 3)])
def test_learns_grammar_across_shards_and_probabilities_sum_to_one(
    spark, order, fan_out
):
    # The third word depends on both preceding words, so only trigrams can identify the 4 valid texts among the 8 combinations.
    rng = random.Random(10)
    train_texts = [
        rng.choice(["a c e", "a d f", "b c f", "b d e"]) for _ in range(2000)
    ]
    eval_texts = [
        " ".join(words)
        for size in range(5)
        for words in product("abcdefz", repeat=size)
    ]
    docs_df = documents(
        spark, [*enumerate(eval_texts), *((-1, text) for text in train_texts)]
    )
    config = SamplingConfig(order, PitmanYor(0.3, 1.0), **FAST_SAMPLING_OPTIONS)
    scored_df = score_documents(docs_df, col("doc_id") >= 0, config, 9000, fan_out)
    scores = dict(scored_df.select("doc_id", "score").collect())
    probabilities = {
        text: 10 ** scores[doc_id] for doc_id, text in enumerate(eval_texts)
    }
    assert 0.995 < sum(probabilities.values()) <= 1
    assert probabilities["a c e"] == pytest.approx(
        1 / 8 if order == 2 else 1 / 4, rel=0.15
    )


def test_edge_case_rows_are_counted_and_scores_are_reproducible(spark):
    rows = build_rows_with_edge_cases(["The cat. the CAT.", "the dog", "İ ONE"])
    held_out = when(col("doc_id") != 0, col("doc_id") % 3 == 0)
    scored_df, rerun_df = (
        score_documents(
            documents(spark, rows),
            held_out,
            SamplingConfig(**FAST_SAMPLING_OPTIONS),
            100_000,
        )
        for _ in range(2)
    )
    assert_counts_and_base_scores(scored_df, rows, lambda doc_id: doc_id % 3 == 0)
    assert collect_sorted_rows(
        scored_df.filter("score < 0 AND perplexity < 1e9"), "*"
    ) == collect_sorted_rows(rerun_df, "*")


def test_handles_empty_input_and_empty_training_set(spark):
    assert (
        score_documents(
            documents(spark, []), lit(False), SamplingConfig(**FAST_SAMPLING_OPTIONS)
        ).count()
        == 0
    )
    untrained_df = score_documents(
        documents(spark, [(1, "a b")]),
        lit(True),
        SamplingConfig(**FAST_SAMPLING_OPTIONS),
    )
    assert collect_sorted_rows(untrained_df, "*") == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)]


def test_report_counts_are_correct_and_held_out_scores_beat_unigram_baseline(
    spark, data_dir
):
    scored_df = language_model_scores(spark, data_dir)
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert_counts_and_base_scores(
        scored_df, rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1
    )
    assert (
        scored_df.filter("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )
