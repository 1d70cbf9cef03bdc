import math

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm.neighbours import (
    RELAXATION,
    build_index,
    nearest_neighbours,
    recall,
)
from ledgerlens.llm.queries import embedding_neighbours
from ledgerlens.llm.vantage_tree import TreeSearch, build_tree
from ledgerlens.sources.tables import read_table
from tests.llm.corpora import collect_sorted_rows, table


def make_embeddings_df(spark, rows):
    return table(
        spark, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}, rows
    )


def brute_force_knn(vectors, query_ids, k=10):
    for query_id in query_ids:
        query = vectors[query_id]
        candidate_ids = [
            key
            for key, vector in vectors.items()
            if key != query_id and len(vector) == len(query)
        ]
        candidates = [(math.dist(query, vectors[key]), key) for key in candidate_ids]
        for rank, (distance, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, distance


def test_larger_relaxation_prunes_more_within_approximation_bound():
    points = np.random.default_rng(0).normal(size=(8000, 6))
    (order, radii), query_ids = build_tree(points), np.arange(200)
    distances = np.linalg.norm(points[query_ids, None] - points, axis=2)
    true_ids = np.argsort(distances)[:, 1:11]
    true_distances = np.sort(distances)[:, 1:11]
    comparison_counts, recalls = [], []
    for relaxation in (1, RELAXATION, 8):
        search = TreeSearch(order, points[order], radii, 10, relaxation)
        neighbour_ids, neighbour_distances = search.nearest(
            query_ids, points[query_ids]
        )
        assert np.all(neighbour_distances <= relaxation * true_distances + 1e-12)
        comparison_counts.append(search.comparisons)
        recalls.append(
            np.mean(
                [
                    np.isin(expected, actual)
                    for expected, actual in zip(true_ids, neighbour_ids)
                ]
            )
        )
    assert (
        comparison_counts[2]
        < comparison_counts[1]
        < comparison_counts[0]
        < 0.4 * distances.size
    )
    assert recalls[0] == 1 and recalls[1] >= 0.9


def test_unrelaxed_search_is_exact_with_ties_duplicates_and_invalid_rows(
    spark, no_broadcasts
):
    grid = np.random.default_rng(1).integers(1, 7, (1200, 3)).tolist()
    vectors = dict(enumerate([*grid, *[[2, 2, 2]] * 600, [1, 2], [4, 6], [9]]))
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 1],
        [1, math.nan, 1],
        [math.inf, 1, 1],
    ]
    embeddings_df = make_embeddings_df(
        spark,
        [
            *vectors.items(),
            (0, vectors[0]),
            (None, [2, 2, 2]),
            *enumerate(invalid_vectors, 5000),
        ],
    )
    queries_df = embeddings_df.filter("vec_id % 40 = 0 OR vec_id >= 1800")
    neighbours_df = nearest_neighbours(
        build_index(embeddings_df, 2000), queries_df, relaxation=1, block_values=60
    )
    expected = list(brute_force_knn(vectors, [*range(0, 1800, 40), 1800, 1801, 1802]))
    assert np.array(collect_sorted_rows(neighbours_df, "*")) == pytest.approx(
        np.array(expected), abs=1e-12
    )


def test_handles_empty_index_or_queries(spark):
    embeddings_df = make_embeddings_df(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = make_embeddings_df(spark, [])
    assert nearest_neighbours(build_index(empty_df), embeddings_df).count() == 0
    assert nearest_neighbours(build_index(embeddings_df), empty_df).count() == 0


def test_neighbours_report_meets_recall_target(spark, large_dir):
    vectors = dict(
        read_table(spark, large_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    neighbours_df = embedding_neighbours(spark, large_dir)
    exact_df = spark.createDataFrame(
        brute_force_knn(vectors, [key for key in vectors if key % 100 == 0]),
        neighbours_df.schema,
    )
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        recall(neighbours_df, exact_df) >= 0.9
        and recall(exact_df.filter("rank <= 4"), exact_df) == 0.4
    )
