import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm.jaccard_join import find_near_duplicates
from ledgerlens.llm.minhash import BayesianFilter, Shingles, compute_signatures
from ledgerlens.llm.queries import near_duplicate_classes
from ledgerlens.sources.tables import read_table
from tests.llm.corpora import (
    documents,
    get_valid_documents,
    generate_words,
    collect_sorted_rows,
    build_rows_with_edge_cases,
)


def brute_force_jaccard_clusters(rows, threshold=0.8):
    words_by_doc = {
        doc_id: tuple(text.lower().encode().split())
        for doc_id, text in get_valid_documents(rows)
    }
    shingles = {
        key: {words[pos : pos + 5] for pos in range(max(len(words) - 4, 1))} - {()}
        for key, words in words_by_doc.items()
    }
    link_counts = dict.fromkeys(words_by_doc, 0)
    clusters = {key: {key} for key in words_by_doc}
    for left, right in combinations(words_by_doc, 2):
        overlap = len(shingles[left] & shingles[right])
        if (
            overlap
            and overlap / (len(shingles[left]) + len(shingles[right]) - overlap)
            >= threshold
        ):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            clusters.update(
                dict.fromkeys(merged := clusters[left] | clusters[right], merged)
            )
    return [
        (key, min(clusters[key]), link_counts[key], min(clusters[key]) < key)
        for key in words_by_doc
    ]


def replace_random_words(rng, words, num_edits):
    positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"edit{rng.random()}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


def test_clusters_and_links_match_brute_force_when_groups_span_many_blocks(
    spark, no_broadcasts
):
    rng = random.Random(3)
    base_words = generate_words(rng, 150)
    passage = generate_words(rng, 60)
    chain = [generate_words(rng, 100)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        replace_random_words(rng, base_words, rng.randint(0, 4)) for _ in range(90)
    ] + chain
    texts += [passage + generate_words(rng, rng.randint(1, 40)) for _ in range(40)] + [
        ["One"],
        ["a", "b"],
        ["A ", "b"],
        [],
    ]
    rows = build_rows_with_edge_cases(
        " ".join(words) for words in rng.sample(texts, len(texts))
    )
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, rows), block_documents=16), "*"
    ) == brute_force_jaccard_clusters(rows)


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = [f"a{n}" for n in range(104)]
    below_threshold = [f"b{n}" for n in range(104)]
    docs_df = documents(
        spark,
        enumerate(
            map(
                " ".join,
                (
                    at_threshold,
                    at_threshold[:84],
                    below_threshold,
                    below_threshold[:83],
                ),
            )
        ),
    )
    actual = collect_sorted_rows(
        find_near_duplicates(docs_df), "doc_id", "class_id", "n_links"
    )
    assert actual == [(0, 0, 1), (1, 0, 1), (2, 2, 0), (3, 3, 0)]


@pytest.mark.parametrize("kept_words, survive", [(84, 300), (54, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_pairs_well_below(
    kept_words, survive
):
    rng = random.Random(4)
    originals = [generate_words(rng, 104) for _ in range(300)]
    shingles = Shingles(
        pa.array(
            " ".join(words[:size]) for size in (104, kept_words) for words in originals
        ),
        5,
    )
    signatures = compute_signatures(shingles.hashes(), shingles.bounds)
    assert (signatures[:300] == signatures[300:]).mean() == pytest.approx(
        (kept_words - 4) / 100, abs=0.01
    )
    left, _ = BayesianFilter(0.8, 1e-6).survivors(
        signatures, np.arange(300), np.arange(300, 600)
    )
    assert len(left) == survive


def test_pruning_bound_matches_posterior_tail_probability():
    rates = np.linspace(0, 1, 200_001)

    def tail_probability(matches):
        density = rates**matches * (1 - rates) ** (32 - matches)
        return density[rates >= 0.8 + 0.2 / 256].sum() / density.sum()

    min_matches = BayesianFilter(0.8, 0.01).fewest_matches[32]
    assert tail_probability(min_matches - 1) < 0.01 <= tail_probability(min_matches)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_texts(spark, rows):
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, rows)), "*"
    ) == brute_force_jaccard_clusters(rows)


def test_near_duplicate_report_matches_brute_force(spark, small_dir):
    expected = brute_force_jaccard_clusters(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    assert collect_sorted_rows(
        near_duplicate_classes(spark, small_dir), "*"
    ) == expected and any(row[3] for row in expected)
