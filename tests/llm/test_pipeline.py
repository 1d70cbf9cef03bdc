import random

import pyarrow as pa
import pytest

import corpus_pipeline
from ledgerlens.llm.bpe import decode_documents, load_ranks
from ledgerlens.llm.frames import store
from ledgerlens.llm.vocabularies import BYTE_RANKS_FILE, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    collect_sorted_rows,
    table,
)

BENCHMARK_TEXT = "which of these eleven words would a careful reader never expect"


@pytest.fixture
def folder(spark, tmp_path):
    """Write documents, toxicity labels and a single-item benchmark. Toxic documents contain a made-up insult."""
    rng = random.Random(11)
    doc_rows = [
        (
            n,
            " ".join(
                generate_words(rng, 30) + ["snarg"] * (n % 4 == 0) * rng.randint(2, 6)
            ),
        )
        for n in range(200)
    ]
    documents(spark, doc_rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    table(spark, {"doc_id": pa.int64(), "toxic": pa.int32()}, labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = table(
        spark, {"item_id": pa.int64(), "text": pa.string()}, [(1, BENCHMARK_TEXT)]
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_filters_documents_and_preserves_schema(spark, folder):
    rng = random.Random(12)
    text_a, text_b, text_c, text_d = (
        " ".join(f"x{word}" for word in generate_words(rng, 100)) for _ in range(4)
    )
    rows = [
        (1, f"{text_a}\nAll rights reserved 2024"),
        (2, "you snarg, you utter snarg"),
        (3, f"{text_b}\nAll rights reserved 2025"),
        (4, text_a),
        (5, text_c),
        (5, text_c),
        (6, f"{text_c} and a little more"),
        (7, f"{text_d} {BENCHMARK_TEXT}"),
        (8, f"Quiz: {BENCHMARK_TEXT}"),
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs_df, ids_by_stage = documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, store(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    docs_df.filter("doc_id < 10"), "doc_id"
                )
            ]
        )
    assert ids_by_stage == [
        [1, 3, 4, 5, 5, 6, 7, 8],
        [1, 3, 5, 5, 6, 7, 8],
        [1, 3, 5, 7, 8],
        [1, 3, 5, 7],
    ]
    expected = [
        rows[0],
        (3, text_b),
        (5, text_c),
        (7, f"{text_d} "),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    assert (
        collect_sorted_rows(docs_df.filter("carried = 'clash'"), "doc_id", "text")
        == expected
    )

    decoded_df = decode_documents(
        corpus_pipeline.encode(spark, docs_df, folder),
        load_ranks(tokenizer_path(BYTE_RANKS_FILE)),
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == [
        (doc_id, (text or "").encode()) for doc_id, text in expected
    ]


def test_drop_toxic_uses_single_scan_without_shuffle(spark, folder, no_broadcasts):
    filtered_df = corpus_pipeline.drop_toxic(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (n,) for n in range(200) if n % 4
    ]


def test_dedup_skips_shuffle_when_ids_are_unique(spark, folder):
    deduped_df = corpus_pipeline.drop_near_duplicates(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and deduped_df.count() == 200


@pytest.mark.parametrize("step", [1, -1])
def test_duplicate_id_retains_text_used_for_similarity_check(
    spark, folder, no_broadcasts, step
):
    rng = random.Random(13)
    original, *unique_texts = (" ".join(generate_words(rng, 40)) for _ in range(21))
    rows = [
        (0, original),
        *enumerate(unique_texts, 1),
        *((n, f"{original} {n}") for n in range(1, 21)),
    ]
    deduped_rows = collect_sorted_rows(
        corpus_pipeline.drop_near_duplicates(
            spark, documents(spark, rows[::step]), folder
        ),
        "*",
    )
    assert len(deduped_rows) > 1 and {row[:2] for row in deduped_rows} < set(rows[:21])


def test_each_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), folder).count() == 0


def test_pipeline_retains_most_input_documents(spark, small_dir):
    encoded_df = corpus_pipeline.run(spark, small_dir)
    assert encoded_df.columns == ["doc_id", "n_tokens", "token_ids"]
    assert (
        0.7
        < encoded_df.count()
        / spark.read.parquet(f"{small_dir}/documents.parquet").count()
        < 0.95
    )
