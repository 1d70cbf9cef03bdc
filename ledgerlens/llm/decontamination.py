"""Remove benchmark passages from training documents using a suffix automaton built from the benchmark items.

Texts are compared word by word. A word is a run of letters, digits and non-ASCII characters, with A-Z lowercased.
The automaton is shipped to the executors, so documents are read once and not shuffled. A benchmark too large for
one automaton is sharded across several, and each additional shard costs one more pass over the documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from ledgerlens.llm.arrays import merge_spans
from ledgerlens.llm.batches import rebatch_by_text_size
from ledgerlens.llm.frames import (
    SPANS_ARROW_TYPE,
    SPANS_SQL_TYPE,
    materialise_lookup_table,
    store,
    total_text_bytes,
    select_texts,
)
from ledgerlens.llm.suffix_automaton import SuffixAutomaton
from ledgerlens.llm.words import ALPHANUMERIC, Words, split_words

AUTOMATON_BYTES = 2 << 20
_FINDINGS_SCHEMA = f"n_words long, n_hit long, longest_match long, item_ids array<string>, spans {SPANS_SQL_TYPE}, text string"
_CONSUMED_COLUMNS = ("text", "earlier")


@dataclass
class _Findings:
    spans: list[tuple[int, int]]
    item_ids: set[str]
    longest_match: int


class _Matcher:
    """A suffix automaton over a set of benchmark items, with the vocabulary that maps their words to ids."""

    def __init__(self, items: pa.Table, min_words: int, item_coverage: float):
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC).lowered()
        encoded = words.strings().dictionary_encode()
        tokens = encoded.indices.to_pylist()
        sequences = [
            (
                item_id,
                tokens[start:end],
                min(min_words, math.ceil(item_coverage * (end - start))),
            )
            for item_id, start, end in zip(
                items["item_id"].to_pylist(), words.bounds, words.bounds[1:]
            )
            if end > start
        ]
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(sequences)
        self._narrowest = min(
            (threshold for _, _, threshold in sequences), default=min_words
        )

    def search(self, words: Words, findings: list[_Findings]) -> None:
        """Run each text through the automaton and add the matches to its findings in place."""
        tokens = (
            pc.index_in(words.lowered().strings(), self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        # An out-of-vocabulary word resets the automaton, so a short run between two of them cannot match.
        oov_positions = np.flatnonzero(tokens < 0)
        starts = np.sort(
            np.concatenate((words.bounds[:-1], oov_positions + 1)), kind="stable"
        )
        ends = np.sort(np.concatenate((words.bounds[1:], oov_positions)), kind="stable")
        is_candidate = ends - starts >= self._narrowest
        rows = np.searchsorted(words.bounds, starts[is_candidate], "right") - 1
        windows = set()
        for row, start, end in zip(
            rows.tolist(), starts[is_candidate].tolist(), ends[is_candidate].tolist()
        ):
            row_findings = findings[row]
            offset = start - int(words.bounds[row])
            for match_end, match_length, window in self._automaton.matches(
                tokens[start:end].tolist()
            ):
                row_findings.spans.append(
                    (offset + match_end - window[1], offset + match_end)
                )
                row_findings.longest_match = max(
                    row_findings.longest_match, match_length
                )
                windows.add((row, window))
        for row, window in windows:
            findings[row].item_ids |= self._automaton.items_with(window)


def decontaminate(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    min_words: int = 10,
    item_coverage: float = 1.0,
    carry: Column | None = None,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Remove every span that matches ``min_words`` consecutive words, or an ``item_coverage`` fraction, of an item.

    ``benchmark_df`` has columns ``(item_id, text)``. Returns one row per row of ``documents_df``, with ``doc_id``,
    ``n_words``, ``n_hit`` (words removed), ``longest_match`` (in words; 0 if none), the sorted matching ``item_ids``,
    the removed ``spans`` as half-open word ranges, and the remaining ``text``. Spans are matched on the input text.

    Null texts are treated as empty, and texts are never truncated. Documents and items with a null id, and items
    with no words, are skipped. Duplicate documents produce duplicate rows, while items are deduplicated.
    Other columns are dropped, but the ``carry`` expression can reference them and is returned as ``carried``.
    """
    if min_words < 1 or not 0 < item_coverage <= 1:
        raise ValueError("min_words must be positive and item_coverage in (0, 1]")
    items_df = (
        benchmark_df.select(col("item_id").cast("string"), "text").dropna().distinct()
    )
    num_shards = max(1, math.ceil(total_text_bytes(items_df) / automaton_bytes))
    texts_df = select_texts(documents_df, carried=carry).withColumn(
        "text_hash", xxhash64("text")
    )

    def search_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_items_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        matcher = _Matcher(shard_items_df.toArrow(), min_words, item_coverage)
        schema = StructType(
            [*df.drop(*_CONSUMED_COLUMNS).schema, *StructType.fromDDL(_FINDINGS_SCHEMA)]
        )
        return df.mapInArrow(
            lambda batches: _decontaminate_batches(batches, matcher), schema
        )

    previous_hit_dfs = [
        store(search_shard(texts_df, shard).filter("n_hit > 0").drop("text"))
        for shard in range(1, num_shards)
    ]
    if previous_hit_dfs:
        hits_df = reduce(DataFrame.union, previous_hit_dfs).groupBy(
            "doc_id", "text_hash"
        )
        hits_df = hits_df.agg(
            collect_set(struct("spans", "item_ids", "longest_match")).alias("earlier")
        )
        texts_df = texts_df.join(
            materialise_lookup_table(hits_df, "2 * length(to_json(earlier))"),
            ["doc_id", "text_hash"],
            "left",
        )
    return search_shard(texts_df, 0).drop("text_hash")


def _decontaminate_batches(
    batches: Iterator[pa.RecordBatch], matcher: _Matcher
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words, findings = split_words(
            batch["text"], ALPHANUMERIC
        ), _read_previous_findings(batch)
        matcher.search(words, findings)
        spans = [merge_spans(row_findings.spans) for row_findings in findings]
        yield pa.record_batch(
            {
                **{
                    name: batch[name]
                    for name in batch.column_names
                    if name not in _CONSUMED_COLUMNS
                },
                "n_words": words.counts,
                "n_hit": [
                    sum(end - start for start, end in row_spans) for row_spans in spans
                ],
                "longest_match": [
                    row_findings.longest_match for row_findings in findings
                ],
                "item_ids": pa.array(
                    [sorted(row_findings.item_ids) for row_findings in findings],
                    pa.list_(pa.string()),
                ),
                "spans": pa.array(spans, SPANS_ARROW_TYPE),
                "text": pa.array(
                    [
                        words.without(row, row_spans)
                        for row, row_spans in enumerate(spans)
                    ],
                    pa.string(),
                ),
            }
        )


def _read_previous_findings(batch: pa.RecordBatch) -> list[_Findings]:
    """Return each text's combined findings from previous passes."""
    previous_hits = (
        batch["earlier"].to_pylist()
        if "earlier" in batch.column_names
        else [None] * batch.num_rows
    )
    return [
        _Findings(
            [(span["start"], span["end"]) for hit in hits for span in hit["spans"]],
            {item_id for hit in hits for item_id in hit["item_ids"]},
            max((hit["longest_match"] for hit in hits), default=0),
        )
        for hits in (hits or [] for hits in previous_hits)
    ]
