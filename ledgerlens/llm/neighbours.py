"""Nearest-neighbour search by Euclidean distance, using one vantage-point tree per shard.

Vectors are hash-partitioned into shards by id, so duplicate vectors cannot skew a shard. Queries are partitioned
into blocks in the same way. Each task searches one tree with one block, and the top results from all trees are
merged per query.

Vectors that are null, empty or all zero, or contain a null or non-finite component, are dropped, as are rows with a
null id. Only vectors of the same dimension are compared. Other columns are ignored.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from ledgerlens.llm.frames import materialise_lookup_table, store
from ledgerlens.llm.vantage_tree import TreeSearch, build_tree
from ledgerlens.schema import require_columns

SHARD_VALUES = 1 << 19
RELAXATION = 1.5
_INDEX_SCHEMA = "width int, shard long, slot long, vec_id long, embedding array<double>, radius double"
_VALID_EMBEDDING_SQL = """
    vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))
"""


def build_index(embeddings: DataFrame, shard_values: int = SHARD_VALUES) -> DataFrame:
    """Index ``(vec_id, embedding)`` rows in trees of about ``shard_values`` vector components each.

    The index is a regular DataFrame with one row per vector, so it can be saved and reloaded. Rows are
    deduplicated by id, keeping the smallest vector.
    """

    def build_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        order, radii = build_tree(_to_embedding_matrix(table))
        table = table.take(order).select(["width", "shard", "vec_id", "embedding"])
        return table.add_column(2, "slot", [np.arange(len(table))]).append_column(
            "radius", [radii]
        )

    return store(
        _partition_embeddings(embeddings, "shard", shard_values)
        .groupBy("width", "shard")
        .applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    relaxation: float = RELAXATION,
    block_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the ``k`` nearest neighbours of each ``(vec_id, embedding)``.

    ``score`` is the exact distance in double precision. Ties are broken by the smaller id, and a query never
    matches its own id. With ``relaxation`` 1 the search is exact. A larger factor prunes more, and may return
    neighbours that are up to that many times farther than the true ones.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")

    def search_shard(tree: pa.Table, query_block: pa.Table) -> pa.Table:
        tree = tree.sort_by("slot")
        query_ids = query_block["vec_id"].to_numpy()
        searcher = TreeSearch(
            tree["vec_id"].to_numpy(),
            _to_embedding_matrix(tree),
            tree["radius"].to_numpy(),
            k,
            relaxation,
        )
        ids, distances = searcher.nearest(query_ids, _to_embedding_matrix(query_block))
        is_found = np.isfinite(distances)
        return pa.table(
            {
                "query_id": query_ids[np.nonzero(is_found)[0]],
                "vec_id": ids[is_found],
                "score": distances[is_found],
            }
        )

    query_blocks = _partition_embeddings(queries, "block", block_values)
    replicated_trees = index.join(
        materialise_lookup_table(query_blocks.select("width", "block").distinct()),
        "width",
    )
    replicated_queries = query_blocks.join(
        materialise_lookup_table(index.select("width", "shard").distinct()), "width"
    )
    tile_keys = ("width", "shard", "block")
    candidates = replicated_trees.groupBy(*tile_keys).cogroup(
        replicated_queries.groupBy(*tile_keys)
    )
    candidates = candidates.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if there are none, for tuning relaxation."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(join_keys).join(
        retrieved.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    num_hits, num_expected = joined.agg(count("hit"), count("*")).first()
    return num_hits / num_expected if num_expected else 1.0


def _partition_embeddings(
    embeddings: DataFrame, group_column: str, values_per_group: int
) -> DataFrame:
    """Hash-partition the valid vectors of each ``width`` into groups of about ``values_per_group`` components."""
    require_columns(embeddings, ("vec_id", "embedding"), "embeddings")
    valid_embeddings = embeddings.select(
        col("vec_id").cast("long"), "embedding"
    ).filter(_VALID_EMBEDDING_SQL)
    counts_by_width = valid_embeddings.groupBy(size("embedding").alias("width")).count()
    counts_by_width = materialise_lookup_table(
        counts_by_width.select(
            "width",
            ceil(col("count") * col("width") / values_per_group).alias("groups"),
        )
    )
    vectors = valid_embeddings.groupBy("vec_id").agg(
        F.min("embedding").cast("array<double>").alias("embedding")
    )
    vectors = vectors.withColumn("width", size("embedding")).join(
        counts_by_width, "width"
    )
    return vectors.withColumn(group_column, pmod(xxhash64("vec_id"), "groups")).drop(
        "groups"
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), -1)
