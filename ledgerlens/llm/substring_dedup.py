"""Cross-document substring deduplication using relative Lempel-Ziv parsing against blocks of the corpus.

Each document is split into blocks that overlap by ``min_words - 1`` words, and each block is indexed by the
fingerprints of its windows of ``min_words`` words. The index pairs a block with an earlier reference block for each
shared window; no other block could add a long factor. Each pair is then parsed on its actual words.

Only fingerprints are shuffled for the full corpus. Duplicates are first resolved within each batch, so a passage
found in every document reaches the index once per batch.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, struct

from ledgerlens.llm.arrays import (
    lengths_to_offsets,
    merge_spans,
    mix64,
    find_run_offsets,
)
from ledgerlens.llm.batches import rebatch_by_text_size
from ledgerlens.llm.frames import (
    SPANS_ARROW_TYPE,
    SPANS_SQL_TYPE,
    materialise_lookup_table,
    store,
    total_text_bytes,
    select_texts,
)
from ledgerlens.llm.parcels import PARCEL_SCHEMA, Columns, Route
from ledgerlens.llm.relative_lz import Reference
from ledgerlens.llm.words import NOT_SPACE, split_words, window_hashes

BLOCK_WINDOWS = 128
INDEX_SHARD_BYTES = 8 << 20
_BLOCK_PAIR_COLUMNS = ("doc_id", "block", "back", "source_block")


def deduplicate_substrings(
    documents: DataFrame,
    min_words: int = 13,
    keep_layout: bool = True,
    block_windows: int = BLOCK_WINDOWS,
    shard_bytes: int = INDEX_SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, always against the original input. Each output row has
    ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as half-open word ranges, and the remaining ``text``.
    Whitespace is preserved if ``keep_layout`` is set; otherwise words are joined by a single space.

    Null text is treated as empty, and long texts are never truncated. Duplicates within a document are kept. Rows
    with the same id are treated as copies of one document and have the same positions removed. Rows with a null id
    are dropped, and other columns are ignored.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = select_texts(documents)
    pairs = store(_find_block_pairs(texts, min_words, block_windows, shard_bytes))
    block_ids = pairs.selectExpr(
        "stack(2, doc_id, block, source_id, source_block) AS (doc_id, block)"
    )
    block_ids = materialise_lookup_table(
        block_ids.groupBy("doc_id").agg(collect_set("block").alias("blocks")),
        "8 * size(blocks)",
    )
    blocks = store(
        texts.join(block_ids, "doc_id").mapInArrow(
            lambda batches: _extract_blocks(batches, min_words, block_windows),
            "doc_id long, block long, words binary",
        )
    )
    source_blocks = blocks.toDF("source_id", "source_block", "source_words")
    spans = (
        pairs.join(blocks, ["doc_id", "block"])
        .join(source_blocks, ["source_id", "source_block"])
        .mapInArrow(
            lambda batches: _parse(batches, min_words, block_windows),
            "doc_id long, start long, end long",
        )
        .groupBy("doc_id")
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )
    return texts.join(
        materialise_lookup_table(spans, "32 * size(spans)"), "doc_id", "left"
    ).mapInArrow(
        lambda batches: _remove_spans(batches, keep_layout),
        f"doc_id long, n_words long, n_removed long, spans {SPANS_SQL_TYPE}, text string",
    )


def _find_block_pairs(
    texts: DataFrame, min_words: int, block_windows: int, shard_bytes: int
) -> DataFrame:
    """Pair each block with earlier blocks that together contain all of its duplicate windows."""
    route = Route(max(1, math.ceil(total_text_bytes(texts) / shard_bytes)))

    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, shard_bytes):
            windows = _assign_source_blocks(_windows(batch, min_words, block_windows))
            # Windows that already have a source need no lookup, so partition them by doc_id to avoid fingerprint skew.
            hashes = np.where(
                windows["back"] == 0, windows["fingerprint"], mix64(windows["doc_id"])
            )
            yield route.send(
                batch["doc_id"][0].as_py(), route.target_of(hashes), windows
            )

    def resolve_sources(shard: int, windows: Columns) -> pa.RecordBatch:
        windows = _assign_source_blocks(windows)
        pairs = {
            name: windows[name][windows["back"] != 0] for name in _BLOCK_PAIR_COLUMNS
        }
        return route.send(shard, route.target_of(mix64(pairs["doc_id"])), pairs)

    def deduplicate_pairs(_: int, pairs: Columns) -> pa.RecordBatch:
        """Drop duplicate pairs, which arise because a block's windows are spread across shards."""
        rows = _distinct_row_indices([pairs[name] for name in _BLOCK_PAIR_COLUMNS])
        doc_ids, blocks, id_deltas, source_blocks = (
            pairs[name][rows].astype(np.int64) for name in _BLOCK_PAIR_COLUMNS
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "block": blocks,
                "source_id": doc_ids - id_deltas,
                "source_block": source_blocks,
            }
        )

    candidate_pairs = route.deliver(
        texts.mapInArrow(partition_windows, PARCEL_SCHEMA),
        resolve_sources,
        PARCEL_SCHEMA,
    )
    return route.deliver(
        candidate_pairs,
        deduplicate_pairs,
        "doc_id long, block long, source_id long, source_block long",
    )


def _windows(batch: pa.RecordBatch, min_words: int, block_windows: int) -> Columns:
    """Compute each window's fingerprint and block. ``back`` is ``doc_id`` minus the source id, or 0 if unknown."""
    words = split_words(batch["text"], NOT_SPACE)
    starts, windows_per_doc = words.windows(min_words)
    return {
        "fingerprint": window_hashes(words.hashes(), min_words)[starts],
        "doc_id": np.repeat(batch["doc_id"].to_numpy(), windows_per_doc),
        "block": (
            (starts - np.repeat(words.bounds[:-1], windows_per_doc)) // block_windows
        ).astype(np.int32),
        "back": np.zeros(len(starts), np.int64),
        "source_block": np.zeros(len(starts), np.int32),
    }


def _assign_source_blocks(windows: Columns) -> Columns:
    """Set each duplicate window's source to its earliest block in ``windows``, then deduplicate by block and source."""
    fingerprints, (doc_ids, blocks, id_deltas, source_blocks) = windows[
        "fingerprint"
    ], (windows[name] for name in _BLOCK_PAIR_COLUMNS)
    order = np.argsort(fingerprints)
    group_sizes = np.diff(find_run_offsets(fingerprints[order]))
    repeated, group_sizes = (
        order[np.repeat(group_sizes > 1, group_sizes)],
        group_sizes[group_sizes > 1],
    )
    repeated = repeated[
        np.lexsort((blocks[repeated], doc_ids[repeated], fingerprints[repeated]))
    ]
    earliest = np.repeat(repeated[lengths_to_offsets(group_sizes)[:-1]], group_sizes)
    is_duplicate = (doc_ids[earliest] < doc_ids[repeated]) & (id_deltas[repeated] == 0)
    duplicates = repeated[is_duplicate]
    sources = earliest[is_duplicate]
    id_deltas[duplicates], source_blocks[duplicates] = (
        doc_ids[duplicates] - doc_ids[sources],
        blocks[sources],
    )

    # An unresolved window may still get a source from another batch, so keep one row per fingerprint and block.
    unresolved_keys = np.where(id_deltas[repeated] == 0, fingerprints[repeated], 0)
    keep = np.ones(len(fingerprints), bool)
    keep[repeated] = False
    keep[
        repeated[
            _distinct_row_indices(
                [
                    unresolved_keys,
                    *(windows[name][repeated] for name in _BLOCK_PAIR_COLUMNS),
                ]
            )
        ]
    ] = True
    return {name: windows[name][keep] for name in ("fingerprint", *_BLOCK_PAIR_COLUMNS)}


def _distinct_row_indices(columns: list[np.ndarray]) -> np.ndarray:
    """Return one row index for each distinct combination of values."""
    order = np.lexsort(columns)
    return order[find_run_offsets(*(column[order] for column in columns))[:-1]]


def _extract_blocks(
    batches: Iterator[pa.RecordBatch], min_words: int, block_windows: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words = split_words(batch["text"], NOT_SPACE)
        rows = batch["blocks"].value_parent_indices().to_numpy()
        blocks = batch["blocks"].flatten().to_numpy()
        first_idx = words.bounds[rows] + blocks * block_windows
        last_idx = (
            np.minimum(
                first_idx + block_windows + min_words - 1, words.bounds[rows + 1]
            )
            - 1
        )
        valid = first_idx <= last_idx
        texts = [
            words.data[start:end]
            for start, end in zip(
                words.starts[first_idx[valid]], words.ends[last_idx[valid]]
            )
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows[valid]),
                "block": blocks[valid],
                "words": pa.array(texts, pa.binary()),
            }
        )


def _parse(
    batches: Iterator[pa.RecordBatch], min_words: int, block_windows: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's duplicate spans. The join groups rows by source block, so its suffix index is reused."""
    cached_words, reference = None, None
    for batch in batches:
        spans = []
        for pair in batch.to_pylist():
            if pair["source_words"] != cached_words:
                cached_words = pair["source_words"]
                reference = Reference(pair["source_words"].split())
            block_offset = pair["block"] * block_windows
            for start, end in merge_spans(
                list(reference.copied_spans(pair["words"].split(), min_words))
            ):
                spans.append(
                    {
                        "doc_id": pair["doc_id"],
                        "start": block_offset + start,
                        "end": block_offset + end,
                    }
                )
        if spans:
            yield pa.RecordBatch.from_pylist(spans)


def _remove_spans(
    batches: Iterator[pa.RecordBatch], keep_layout: bool
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words = split_words(batch["text"], NOT_SPACE)
        spans = [
            merge_spans(
                [
                    (span["start"], min(span["end"], count))
                    for span in doc_spans or []
                    if span["start"] < count
                ]
            )
            for doc_spans, count in zip(
                batch["spans"].to_pylist(), words.counts.tolist()
            )
        ]
        cleaned = [words.without(row, doc_spans) for row, doc_spans in enumerate(spans)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": [
                    sum(end - start for start, end in doc_spans) for doc_spans in spans
                ],
                "spans": pa.array(spans, SPANS_ARROW_TYPE),
                "text": pa.array(
                    (
                        cleaned
                        if keep_layout
                        else [b" ".join(text.split()) for text in cleaned]
                    ),
                    pa.string(),
                ),
            }
        )
