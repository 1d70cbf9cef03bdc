"""Connected components: distributed for edge DataFrames, and in-memory for small graphs within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from ledgerlens.llm.frames import store


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(doc_id, root)`` for each non-root node of a two-column edge list; a root is its component's minimum id.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond". Each step is a min aggregation and a join, so a node's neighbours are never collected in one place.
    """
    endpoint_cols = edges_df.columns
    edges_df = edges_df.select(
        greatest(*endpoint_cols).alias("doc_id"), least(*endpoint_cols).alias("root")
    )
    edges_df = store(edges_df.filter("doc_id > root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = store(_small_star(_large_star(edges_df)))
    return edges_df


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node id in each node's component, given edges ``(left[i], right[i])``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _large_star(edges_df: DataFrame) -> DataFrame:
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed(
        "doc_id", "root"
    )
    return edges_df.join(min_neighbours_df, "root", "left").select(
        "doc_id", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    joined_df = edges_df.join(_get_min_neighbours(edges_df), "doc_id")
    return joined_df.selectExpr(
        "if(root = lowest, doc_id, root) AS doc_id", "lowest AS root"
    ).distinct()


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    """Materialise each node's minimum neighbour so joins reshuffle both sides and Spark can split skewed partitions."""
    return store(edges_df.groupBy("doc_id").agg(F.min("root").alias("lowest")))


def _is_star_forest(edges_df: DataFrame) -> bool:
    roles_by_node = edges_df.selectExpr(
        "stack(2, doc_id, 1, root, 0) AS (id, is_leaf)"
    ).groupBy("id")
    return (
        roles_by_node.agg(expr("sum(is_leaf) > 0 AND count(*) > 1").alias("unsettled"))
        .filter("unsettled")
        .count()
        == 0
    )
