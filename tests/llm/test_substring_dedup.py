import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.queries import repeated_passages
from ledgerlens.llm.relative_lz import Reference
from ledgerlens.llm.substring_dedup import deduplicate_substrings
from ledgerlens.sources.tables import read_table
from tests.llm.corpora import (
    documents,
    get_valid_documents,
    generate_words,
    collect_sorted_rows,
    build_rows_with_edge_cases,
)


def brute_force_substring_dedup(rows, width=13):
    first_doc_by_ngram = {}
    for doc_id, text in get_valid_documents(rows):
        words, removed_positions = tuple(text.encode().split()), set()
        for pos in range(len(words) - width + 1):
            if first_doc_by_ngram.setdefault(words[pos : pos + width], doc_id) < doc_id:
                removed_positions.update(range(pos, pos + width))
        yield doc_id, len(words), len(removed_positions), b" ".join(
            w for pos, w in enumerate(words) if pos not in removed_positions
        ).decode()


def test_finds_duplicate_span_across_greedy_factor_boundary():
    reference = Reference(b"a b c x b c d e".split())
    words = b"a b c d e z".split()
    assert reference.factors(words) == [(0, 3), (3, 5)]
    assert list(reference.copied_spans(words, 4)) == [(1, 5)]


@settings(database=None, deadline=None, max_examples=500)
@given(st.text("ab", max_size=30), st.text("aaabbbc", max_size=30), st.integers(1, 6))
def test_spans_exactly_cover_windows_found_in_reference(reference_text, text, width):
    spans = Reference([letter.encode() for letter in reference_text]).copied_spans(
        [letter.encode() for letter in text], width
    )
    starts = [
        pos
        for pos in range(len(text) - width + 1)
        if text[pos : pos + width] in reference_text
    ]
    assert {pos for span in spans for pos in range(*span)} == {
        pos + offset for pos in starts for offset in range(width)
    }


def test_preserves_whitespace_and_intra_document_duplicates(spark):
    docs_df = documents(spark, [(1, "a b c a b c"), (2, "x\n a\tb  c\ny A b c")])
    first, second = deduplicate_substrings(docs_df, 3).orderBy("doc_id").collect()
    assert (first.text, second.text, list(map(tuple, second.spans))) == (
        "a b c a b c",
        "x\n \ny A b c",
        [(1, 4)],
    )


@pytest.mark.parametrize("width, vocabulary", [(5, 4), (13, 2)])
def test_matches_brute_force_across_many_blocks_and_shards(
    spark, no_broadcasts, width, vocabulary
):
    rng = random.Random(width)
    passage = generate_words(rng, 30)
    texts = [
        generate_words(rng, rng.randint(0, 90), vocabulary)
        + passage * rng.randint(0, 2)
        for _ in range(70)
    ]
    rows = build_rows_with_edge_cases(
        [*map(" ".join, texts), " ".join(f"long{i}" for i in range(40))]
    )
    deduped_df = deduplicate_substrings(
        documents(spark, rows), width, False, block_windows=7, shard_bytes=20_000
    )
    assert collect_sorted_rows(deduped_df.drop("spans"), "*") == list(
        brute_force_substring_dedup(rows, width)
    )


def test_removes_same_positions_from_texts_sharing_an_id(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, "x a b c"), (2, "p q"), (2, None)])
    actual = collect_sorted_rows(
        deduplicate_substrings(docs_df, 3, False), "doc_id", "text"
    )
    assert actual == [(1, "a b c"), (2, ""), (2, "p"), (2, "x")]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert collect_sorted_rows(
        deduplicate_substrings(documents(spark, rows)).drop("spans"), "*"
    ) == list(brute_force_substring_dedup(rows))


def test_repeated_passages_report_matches_brute_force(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*counts, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *counts, deduped_text in brute_force_substring_dedup(rows)
    ]
    assert collect_sorted_rows(repeated_passages(spark, data_dir), "*") == expected
