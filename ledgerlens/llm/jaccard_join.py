"""Near-duplicate detection: a self-join of documents on the Jaccard similarity of their word shingles.

1. Compute a MinHash signature for every document in one pass. Deduplicate exact copies, keeping the smallest id.
2. Bucket signatures by LSH band and drop unlikely pairs with Bayesian pruning. Each task emits only a spanning
   forest of the remaining pairs; its connected components are the candidate groups.
3. Shuffle the texts by candidate group, prune the pairs in the same way, and verify the rest exactly.

Pairs are materialised only inside tasks. A large bucket or candidate group is split into blocks, and each task
processes a tile (a pair of blocks). Counting the links among ``n`` distinct near duplicates is quadratic, but the
work is distributed across the cluster.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from ledgerlens.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    concat_ranges,
    offsets_to_run_ids,
    chunk_by_size,
)
from ledgerlens.llm.batches import rebatch_by_text_size, rebatch_by_group
from ledgerlens.llm.components import connected_components, find_local_roots
from ledgerlens.llm.frames import materialise_lookup_table, store, select_texts
from ledgerlens.llm.minhash import (
    SIGNATURE_VALUES,
    BayesianFilter,
    Shingles,
    choose_band_width,
    compute_signatures,
)
from ledgerlens.session import shuffle_partitions

BLOCK_DOCUMENTS = 512
# Groups too small to fill this many blocks use smaller ones, down to a quarter of the size, for more parallelism.
_TARGET_BLOCKS = 16
# A text is weighted as one extra document per this many shingles, which also bounds a block's size in bytes.
_SHINGLES_PER_DOCUMENT = 2048
# Small enough for a batch's shingles to stay in the CPU cache across all permutations.
_SKETCH_BATCH_BYTES = 512 << 10
_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, content binary, n_shingles long, signature binary"
)
_LINK_SCHEMA = "doc_id long, root long, links long"
_PAIRS_PER_CHUNK = 1 << 18
_TILE_KEYS = ("group", "low", "high")


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tolerance: float = 1e-6,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``is_duplicate`` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``. ``n_links``
    counts a document's links, including exact copies. ``class_id`` is the smallest id in the connected component,
    and all other documents in the component are duplicates. There are no false positives. A link right at the
    threshold is missed about once in 100,000 times, and more similar pairs far less often.

    Words are split on whitespace and lower-cased, and texts are never truncated. A text that is null or contains
    no words has no links. Rows are deduplicated by id, rows with a null id are dropped, and other columns are
    ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must be in (0, 1] and shingle_words positive")
    pair_filter = BayesianFilter(threshold, tolerance)
    texts = select_texts(documents).withColumn("text_hash", xxhash64("text"))
    sketches = texts.mapInArrow(
        lambda batches: _compute_sketches(batches, shingle_words), _SKETCH_SCHEMA
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text_hash"))
    sketches = store(
        sketches.withColumn("repeat", row_number).filter("repeat = 1").drop("repeat")
    )
    content_groups = sketches.filter("n_shingles > 0").groupBy("content")
    content_groups = store(
        content_groups.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    unique_docs = store(
        sketches.drop("content").join(content_groups.drop("content"), "doc_id")
    )

    candidate_groups = _find_candidate_groups(
        unique_docs, choose_band_width(threshold), pair_filter, block_documents
    )
    tiles = _build_text_tiles(texts, unique_docs, candidate_groups, block_documents)
    verified = store(
        tiles.mapInArrow(
            lambda batches: _verify_candidates(
                batches, pair_filter, shingle_words, threshold
            ),
            _LINK_SCHEMA,
        )
    )
    content_classes = (
        content_groups.join(
            connected_components(verified.select("doc_id", "root")), "doc_id", "left"
        )
        .join(
            verified.groupBy("doc_id").agg(F.sum("links").alias("links")),
            "doc_id",
            "left",
        )
        .selectExpr(
            "content",
            "coalesce(root, doc_id) AS root",
            "copies - 1 + coalesce(links, 0) AS links",
        )
    )
    return sketches.join(
        content_classes.filter("links > 0"), "content", "left"
    ).selectExpr(
        "doc_id",
        "coalesce(root, doc_id) AS class_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(root < doc_id, false) AS is_duplicate",
    )


def _find_candidate_groups(
    unique_docs: DataFrame,
    band_width: int,
    pair_filter: BayesianFilter,
    block_documents: int,
) -> DataFrame:
    """Return ``(doc_id, group)`` for each document in at least one pair that passes pruning."""
    bands = unique_docs.withColumn(
        "start",
        expr(
            f"explode(sequence(1, {SIGNATURE_VALUES - band_width + 1}, {band_width}))"
        ),
    )
    buckets = bands.select(
        "doc_id",
        xxhash64("start", substring("signature", "start", band_width)).alias("group"),
    )
    members = _with_block_counts(buckets, lit(1), block_documents).join(
        unique_docs.select("doc_id", "signature"), "doc_id"
    )
    forest = _replicate_to_tiles(members).mapInArrow(
        lambda batches: _build_spanning_forests(batches, pair_filter),
        "doc_id long, root long",
    )
    roots = connected_components(forest)
    return roots.select(
        explode(array("doc_id", "root")).alias("doc_id"), col("root").alias("group")
    ).distinct()


def _build_text_tiles(
    texts: DataFrame,
    unique_docs: DataFrame,
    candidate_groups: DataFrame,
    block_documents: int,
) -> DataFrame:
    """Build the tiles of each candidate group, with every member's text, signature and copy count."""
    members = store(unique_docs.join(candidate_groups, "doc_id"))
    members = _with_block_counts(
        members, 1 + floor(col("n_shingles") / _SHINGLES_PER_DOCUMENT), block_documents
    )
    members_with_text = texts.join(
        materialise_lookup_table(members, "length(signature)"), ["doc_id", "text_hash"]
    )
    return _replicate_to_tiles(members_with_text.dropDuplicates(["doc_id"]))


def _with_block_counts(
    members: DataFrame, weight: Column, block_capacity: int
) -> DataFrame:
    """Add the number of ``blocks`` that each member's group needs, and drop singleton groups."""
    full_blocks = F.sum(weight) / block_capacity
    num_blocks = ceil(
        greatest(full_blocks, least(4 * full_blocks, lit(_TARGET_BLOCKS)))
    )
    group_sizes = members.groupBy("group").agg(
        count("*").alias("size"), num_blocks.alias("blocks")
    )
    return members.join(
        materialise_lookup_table(group_sizes.filter("size > 1").drop("size")), "group"
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile that includes its ``block``, and partition a group's tiles round-robin."""
    num_partitions = shuffle_partitions(members.sparkSession)
    return (
        members.withColumn("block", pmod(xxhash64("doc_id"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("blocks", "other")
        .repartitionById(
            num_partitions,
            expr(
                f"int(pmod(hash(group) + high * (high + 1) DIV 2 + low, {num_partitions}))"
            ),
        )
        .sortWithinPartitions(*_TILE_KEYS, "doc_id")
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _SKETCH_BATCH_BYTES):
        shingles, row_offsets = Shingles(batch["text"], shingle_words), np.arange(
            batch.num_rows + 1
        )
        hashes = shingles.hashes()
        signatures = compute_signatures(hashes, shingles.bounds)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "content": [
                    xxhash.xxh3_128_digest(doc_hashes)
                    for doc_hashes in np.split(hashes, shingles.bounds[1:-1])
                ],
                "n_shingles": shingles.counts,
                "signature": to_binary_column(
                    signatures, row_offsets * SIGNATURE_VALUES
                ).cast(pa.binary()),
            }
        )


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], pair_filter: BayesianFilter
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the pairs that pass pruning in each tile.

    All members are first compared with the tile's first row, the pivot. Those that match are connected through
    it, so only the unmatched members need to be compared with the whole tile.
    """
    for batch, offsets in rebatch_by_group(batches, _TILE_KEYS):
        signatures = _read_signatures(batch)
        rows = np.arange(batch.num_rows)
        tile_ids = offsets_to_run_ids(offsets)
        doc_ids, nodes = np.unique(batch["doc_id"].to_numpy(), return_inverse=True)
        pivots, matched = pair_filter.survivors(signatures, offsets[tile_ids], rows)
        roots = find_local_roots(len(doc_ids), nodes[pivots], nodes[matched])
        is_unmatched = ~np.isin(rows, matched)
        unmatched = rows[is_unmatched]
        tile_sizes = np.diff(offsets)[tile_ids[unmatched]]
        for chunk in chunk_by_size(tile_sizes, _PAIRS_PER_CHUNK):
            left = np.repeat(unmatched[chunk], tile_sizes[chunk])
            right = concat_ranges(
                offsets[tile_ids[unmatched[chunk]]], tile_sizes[chunk]
            )
            needs_check = (~is_unmatched[right] | (left < right)) & (
                roots[nodes[left]] != roots[nodes[right]]
            )
            left, right = pair_filter.survivors(
                signatures, left[needs_check], right[needs_check]
            )
            roots = find_local_roots(
                len(doc_ids), roots[nodes[left]], roots[nodes[right]]
            )[roots]
        yield pa.record_batch({"doc_id": doc_ids, "root": doc_ids[roots]}).filter(
            doc_ids != doc_ids[roots]
        )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch],
    pair_filter: BayesianFilter,
    shingle_words: int,
    threshold: float,
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's candidate pairs, and yield the tile-local root and link count of every linked document."""
    for batch, offsets in rebatch_by_group(batches, _TILE_KEYS):
        doc_ids, blocks, copies = (
            batch[name].to_numpy() for name in ("doc_id", "block", "copies")
        )
        signatures = _read_signatures(batch)
        is_diagonal = batch["low"].to_numpy() == batch["high"].to_numpy()
        roots = doc_ids.copy()
        link_counts = np.zeros(batch.num_rows, np.int64)
        for start, end in zip(offsets, offsets[1:]):
            tile, (left, right) = slice(start, end), np.triu_indices(end - start, 1)
            belongs_to_tile = is_diagonal[start] | (
                blocks[tile][left] != blocks[tile][right]
            )
            left, right = pair_filter.survivors(
                signatures[tile], left[belongs_to_tile], right[belongs_to_tile]
            )
            left, right = _filter_similar_pairs(
                batch["text"][tile], left, right, shingle_words, threshold
            )
            roots[tile] = doc_ids[tile][find_local_roots(end - start, left, right)]
            link_counts[tile] = np.bincount(
                np.append(left, right),
                copies[tile][np.append(right, left)],
                end - start,
            )
        yield pa.record_batch(
            {"doc_id": doc_ids, "root": roots, "links": link_counts}
        ).filter(link_counts > 0)


def _filter_similar_pairs(
    texts: pa.Array,
    left: np.ndarray,
    right: np.ndarray,
    shingle_words: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose exact Jaccard similarity is at least ``threshold``."""
    if not len(left):
        return left, right
    text_indices, (i, j) = np.unique(np.stack((left, right)), return_inverse=True)
    overlaps = Shingles(texts.take(text_indices), shingle_words).overlaps()
    is_similar = (
        overlaps[i, j] / (overlaps[i, i] + overlaps[j, j] - overlaps[i, j]) >= threshold
    )
    return left[is_similar], right[is_similar]


def _read_signatures(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(
        flatten_binary_column(batch["signature"])[0], np.uint8
    ).reshape(-1, SIGNATURE_VALUES)
