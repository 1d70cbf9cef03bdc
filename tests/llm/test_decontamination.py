import hashlib
import math
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.decontamination import decontaminate
from ledgerlens.llm.queries import benchmark_contamination
from ledgerlens.llm.suffix_automaton import SuffixAutomaton
from ledgerlens.sources.tables import read_table
from tests.llm.corpora import (
    documents,
    get_valid_documents,
    generate_words,
    collect_sorted_rows,
    table,
    build_rows_with_edge_cases,
)


def make_benchmark_df(spark, rows):
    return table(spark, {"item_id": pa.int64(), "text": pa.string()}, rows)


def tokenise_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_decontaminate(rows, items, min_words=10, coverage=1.0):
    ngram_index = {}
    for item_id, words in (
        (item_id, tokenise_words(text))
        for item_id, text in items
        if item_id is not None
    ):
        width = min(min_words, math.ceil(coverage * len(words)))
        for start in range(len(words) - width + 1 if words else 0):
            ngram_index.setdefault(words[start : start + width], set()).add(
                str(item_id)
            )
    widths = set(map(len, ngram_index))
    for doc_id, text in get_valid_documents(rows):
        words = tokenise_words(text)
        candidate_spans = (
            (pos, pos + width)
            for width in widths
            for pos in range(len(words) - width + 1)
        )
        matched_spans = [
            (start, end)
            for start, end in candidate_spans
            if words[start:end] in ngram_index
        ]
        matched_ids = {
            matched_id
            for start, end in matched_spans
            for matched_id in ngram_index[words[start:end]]
        }
        yield doc_id, len(words), len(
            {pos for span in matched_spans for pos in range(*span)}
        ), sorted(matched_ids)


TOKEN_LIST_STRATEGY = st.lists(st.integers(0, 2), min_size=1, max_size=12)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(TOKEN_LIST_STRATEGY, st.integers(1, 5)), max_size=4),
    TOKEN_LIST_STRATEGY,
)
def test_suffix_automaton_finds_all_windows_and_longest_match(items, stream):
    items = [
        (str(item_id), tokens, min(min_length, len(tokens)))
        for item_id, (tokens, min_length) in enumerate(items)
    ]
    automaton = SuffixAutomaton(items)
    expected = set()
    for end in range(1, len(stream) + 1):
        suffixes = [bytes(stream[start:end]) for start in range(end + 1)]
        match_lengths = {
            item_id: max(
                len(suffix) for suffix in suffixes if suffix in bytes(item_tokens)
            )
            for item_id, item_tokens, _ in items
        }
        expected |= {
            (end, max(match_lengths.values()), item_id)
            for item_id, _, min_length in items
            if match_lengths[item_id] >= min_length
        }
    matches = automaton.matches(stream)
    assert {
        (end, length, item_id)
        for end, length, window in matches
        for item_id in automaton.items_with(window)
    } == expected


def test_removes_contaminated_spans_and_preserves_remaining_text(spark):
    docs_df = documents(
        spark, [(1, "Intro.\nWHAT is, the capital? Outro: yes no"), (2, "what is the")]
    )
    benchmark_df = make_benchmark_df(
        spark, [(10, "What is the capital of France"), (9, "Yes/no")]
    )
    first, second = (
        decontaminate(docs_df, benchmark_df, min_words=4).orderBy("doc_id").collect()
    )
    assert (first.text, first.item_ids, first.longest_match) == (
        "Intro.\n? Outro: ",
        ["10", "9"],
        4,
    )
    assert list(map(tuple, first.spans)) == [(1, 5), (6, 8)]
    assert (second.text, second.n_hit) == ("what is the", 0)


@pytest.mark.parametrize("coverage, automaton_bytes", [(1.0, 1 << 20), (0.6, 150)])
def test_hits_match_brute_force_with_single_or_multiple_automata(
    spark, no_broadcasts, coverage, automaton_bytes
):
    rng = random.Random(2)
    items = [
        (item_id, " ".join(generate_words(rng, rng.randint(3, 14), 5)))
        for item_id in range(14)
    ]
    items += [
        items[0],
        (3, "one"),
        (None, "tabs"),
        (20, None),
        (21, "?!"),
        (22, "long9972 long0"),
    ]
    rows = build_rows_with_edge_cases(
        " ".join(generate_words(rng, rng.randint(0, 120), 6)) for _ in range(60)
    )
    input_dfs = documents(spark, rows), make_benchmark_df(spark, items)
    cleaned_df = decontaminate(*input_dfs, 5, coverage, automaton_bytes=automaton_bytes)
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == list(brute_force_decontaminate(rows, items, 5, coverage))


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        decontaminate(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
    cleaned_df = decontaminate(
        documents(spark, [(1, "a b"), (2, None)]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "n_hit", "text") == [
        (1, 0, "a b"),
        (2, 0, ""),
    ]


def test_contamination_report_matches_brute_force(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force_decontaminate(
            rows, read_table(spark, data_dir, "benchmark").collect()
        )
    ]
    assert (
        collect_sorted_rows(
            benchmark_contamination(spark, data_dir).drop("longest_match"), "*"
        )
        == expected
    )
    assert any(row[-1] for row in expected)
