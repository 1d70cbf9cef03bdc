"""The Chinese restaurant franchise of an n-gram model, stored as shards in a shared directory.

A restaurant is a context, and its dishes are the words that follow it. Each of its tables is a customer in the
parent restaurant, whose context drops the oldest word. The root has an empty context and a uniform base distribution.

* A *batch* is a group of documents, with a mapping from each token to its distinct n-gram.
* A *dish shard* holds dishes of all levels, hash-partitioned by their last two words. A frequent context is therefore
  spread over all shards, and a frequent n-gram is pre-aggregated to one record per batch.
* A *ledger shard* holds the totals of restaurants and root dishes, hash-partitioned by key.

Responses arrive in request order, so keys are sent only once. Each method runs as one task on one shard. Random
generators are seeded by shard and sweep, so a retried task writes the same files.
Words and contexts are identified by 64-bit hashes.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerlens.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    find_run_offsets,
    offsets_to_run_ids,
)
from ledgerlens.llm.parcels import Columns, Route, pack, unpack
from ledgerlens.llm.pitman_yor import PitmanYor
from ledgerlens.llm.shared_files import read_file, write_file
from ledgerlens.llm.words import NOT_SPACE, split_words

ROOT_TOTALS_SCHEMA = (
    "shard long, tokens long, words long, customers long, tables long, mass double"
)
SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
# End-of-document token, also used to pad the context at the start of a document.
_BOUNDARY = np.uint64(0)
_SEATING_FIELDS = ("customers", "tables", "root_customers", "root_tables")
_DISH_DRAWS, _LEDGER_DRAWS, _ROOT_DRAWS = range(3)


class RootTotals(NamedTuple):
    """The training token count, the vocabulary size and the root restaurant's totals after a sweep."""

    tokens: int = 0
    words: int = 0
    customers: int = 0
    tables: int = 0
    mass: float = 0.0


class _Level(NamedTuple):
    """The restaurant key and parent dish index of each dish at one context length."""

    restaurant: np.ndarray
    parent: np.ndarray


class _Dishes(NamedTuple):
    """A dish shard: levels (shortest context first), top-level counts, and each key's ledger shard and active flag."""

    levels: Sequence[_Level]
    counts: np.ndarray
    ledger: np.ndarray
    lively: np.ndarray

    def columns(self) -> Columns:
        arrays = [
            self.counts,
            self.ledger,
            self.lively,
            *(array for level in self.levels for array in level),
        ]
        return {str(i): array for i, array in enumerate(arrays)}

    @classmethod
    def of(cls, columns: Columns) -> "_Dishes":
        counts, ledger, is_active, *level_arrays = columns.values()
        return cls(
            [_Level(*level) for level in zip(level_arrays[::2], level_arrays[1::2])],
            counts,
            ledger,
            is_active,
        )


@dataclass(frozen=True)
class Franchise:
    """Shard storage location and routing, with the tasks that run on each shard."""

    folder: str
    order: int
    process: PitmanYor
    seed: int
    batches: Route
    dishes: Route
    ledger: Route

    def count_batch(self, batch_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Send a batch's distinct n-grams, with their counts in its training documents, to the dish shards."""
        lengths, vocabulary, columns = _tokenise(batch["text"], self.order)
        _, ngram_indices = _build_dish_hierarchy(columns, len(vocabulary))
        representative_rows = np.empty(ngram_indices.max() + 1, np.int64)
        representative_rows[ngram_indices] = np.arange(len(ngram_indices))
        ngrams = {
            f"word{lag}": vocabulary[column[representative_rows]]
            for lag, column in enumerate(columns)
        }
        held_out = batch["held_out"].to_numpy(zero_copy_only=False)
        ngrams["count"] = np.bincount(
            ngram_indices[~np.repeat(held_out, lengths)],
            minlength=len(representative_rows),
        )
        targets = self.dishes.target_of(
            mix64(ngrams["word1"] * GOLDEN_RATIO_64 + ngrams["word0"])
        )
        response_indices = np.empty(len(targets), np.int32)
        response_indices[np.argsort(targets, kind="stable")] = np.arange(len(targets))
        documents = {
            "doc_id": batch["doc_id"].to_numpy(),
            "held_out": held_out,
            "length": lengths,
        }
        self._save(
            f"batch-{batch_id}", documents | {"answer": response_indices[ngram_indices]}
        )
        return self.dishes.send(batch_id, targets, ngrams)

    def open_dishes(self, shard: int, ngrams: Columns) -> pa.RecordBatch:
        """Merge a shard's n-grams, initialise one table per dish, and register words and contexts with the ledger."""
        vocabulary, codes = _factorise(
            np.concatenate([ngrams[f"word{lag}"] for lag in range(self.order)])
        )
        hierarchy, dish_indices = _build_dish_hierarchy(
            np.split(codes, self.order), len(vocabulary)
        )
        contexts = [vocabulary[hierarchy[0][0]]]
        for oldest_word, parent in hierarchy[1:]:
            contexts.append(
                mix64(
                    contexts[-1][parent] * GOLDEN_RATIO_64
                    + vocabulary[oldest_word]
                    + np.uint64(1)
                )
            )
        keys, key_indices = _factorise(np.concatenate((vocabulary, *contexts)))
        word_keys, *restaurants = np.split(
            key_indices, np.cumsum([len(vocabulary), *map(len, contexts[:-1])])
        )
        parents = [word_keys[hierarchy[0][1]], *(parent for _, parent in hierarchy[1:])]
        levels = [_Level(*level) for level in zip(restaurants, parents)]

        counts = _sum_by_group(dish_indices, ngrams["count"], len(parents[-1]))
        word_counts, is_active = _compute_key_usage(levels, counts, len(keys))
        dishes = _Dishes(levels, counts, self.ledger.target_of(keys), is_active)
        self._save(f"dishes-{shard}", dishes.columns())
        self._save_askers(
            f"dish-askers-{shard}", ngrams["sender"], dish_indices, len(counts)
        )
        partial_totals = self._seat(
            shard, 0, dishes, [np.zeros(len(parent)) for parent in parents]
        )
        return self.ledger.send(
            shard,
            dishes.ledger,
            partial_totals | {"key": keys, "uses": word_counts, "lively": is_active},
        )

    def open_ledger(self, shard: int, partial_totals: Columns) -> pa.RecordBatch:
        """Index a ledger shard's keys and aggregate their initial partial totals."""
        keys, key_indices = _factorise(partial_totals["key"])
        self._save_askers(
            f"ledger-askers-{shard}", partial_totals["sender"], key_indices, len(keys)
        )
        self._save(
            f"ledger-{shard}",
            {
                "uses": _sum_by_group(key_indices, partial_totals["uses"], len(keys)),
                "lively": partial_totals["lively"],
            },
        )
        return self.total(shard, partial_totals, 0, RootTotals())

    def total(
        self, shard: int, partial_totals: Columns, sweep: int, root: RootTotals
    ) -> pa.RecordBatch:
        """Sum a sweep's partial totals by key and resample the root's tables. Return a ``ROOT_TOTALS_SCHEMA`` row."""
        word_counts = self._load(f"ledger-{shard}")["uses"]
        rng = self._random(_LEDGER_DRAWS, sweep, shard)
        _, key_indices = self._load_askers(f"ledger-askers-{shard}")
        totals = {
            name: _sum_by_group(key_indices, partial_totals[name], len(word_counts))
            for name in (*_SEATING_FIELDS[:-1], "mass")
        }
        customers = totals["root_customers"]
        table_weight = (
            self._root_draws(sweep, root)[0] / (root.words + 1) if sweep else 0.0
        )
        tables = totals["root_tables"] = self.process.draw_tables(
            customers, np.full(len(word_counts), table_weight), rng
        )
        mass = totals["root_mass"] = self.process.draw_mass(
            customers, tables, rng
        ).astype(np.float32)
        self._save(f"totals-{shard}-{sweep}", totals)
        shard_totals = RootTotals(
            word_counts.sum(),
            np.count_nonzero(word_counts),
            customers.sum(),
            tables.sum(),
            mass.sum(dtype=float),
        )
        return pa.RecordBatch.from_pylist([{"shard": shard} | shard_totals._asdict()])

    def offer_draws(self, shard: int, sweep: int, root: RootTotals) -> pa.RecordBatch:
        """Sample restaurant rates and distributions from the previous sweep's totals and send them to dish shards."""
        totals = self._load(f"totals-{shard}-{sweep - 1}")
        rng = self._random(_LEDGER_DRAWS, sweep, shard, 1)
        _, root_spare_mass = self._root_draws(sweep, root)
        samples = {
            "rate": self.process.draw_rate(totals["tables"], rng),
            "root_chance": (totals["root_mass"] + root_spare_mass / (root.words + 1))
            / (root.mass + root_spare_mass),
        }
        if self.order > 2:
            samples["spare"] = self.process.draw_spare_mass(totals["tables"], rng)
            samples["scale"] = 1 / (totals["mass"] + samples["spare"])
        senders, key_indices = self._load_askers(f"ledger-askers-{shard}")
        is_active = self._load(f"ledger-{shard}")["lively"]
        responses = {
            name: values.astype(np.float32)[key_indices[is_active]]
            for name, values in samples.items()
        }
        return self.dishes.send(shard, senders[is_active], responses)

    def reseat(self, shard: int, responses: Columns, sweep: int) -> pa.RecordBatch:
        """Resample a dish shard's tables from the ``offer_draws`` output and send new partial totals to the ledger."""
        dishes = _Dishes.of(self._load(f"dishes-{shard}"))
        previous_seating = self._load(f"seating-{shard}-{sweep - 1}")

        def get_samples(name: str) -> np.ndarray:
            by_key = np.zeros(len(dishes.lively))
            by_key[dishes.lively] = responses[name]
            return by_key

        probs = get_samples("root_chance")
        table_weights = []
        for depth, (restaurant, parent) in enumerate(dishes.levels):
            table_weights.append(get_samples("rate")[restaurant] * probs[parent])
            if (mass := previous_seating.get(f"mass{depth}")) is not None:
                probs = (
                    mass + get_samples("spare")[restaurant] * probs[parent]
                ) * get_samples("scale")[restaurant]
        return self.ledger.send(
            shard, dishes.ledger, self._seat(shard, sweep, dishes, table_weights)
        )

    def offer_seatings(self, shard: int, sweeps: Sequence[int]) -> pa.RecordBatch:
        """Send each key's training count, and its totals for the given sweeps, to the dish shards."""
        by_key = {"uses": self._load(f"ledger-{shard}")["uses"]}
        for sweep in sweeps:
            totals = self._load(f"totals-{shard}-{sweep}")
            by_key |= {f"{name}{sweep}": totals[name] for name in _SEATING_FIELDS}
        senders, key_indices = self._load_askers(f"ledger-askers-{shard}")
        return self.dishes.send(
            shard,
            senders,
            {
                name: _downcast_counts(values)[key_indices]
                for name, values in by_key.items()
            },
        )

    def predict(
        self, shard: int, responses: Columns, roots: Mapping[int, RootTotals]
    ) -> pa.RecordBatch:
        """Average each n-gram's predictive probability over the sweeps in ``roots`` and send it to the batches."""
        dishes = _Dishes.of(self._load(f"dishes-{shard}"))
        mean_probs = 0.0
        for sweep, root in roots.items():
            total_customers, total_tables, *root_counts = (
                responses[f"{name}{sweep}"] for name in _SEATING_FIELDS
            )
            seating = self._load(f"seating-{shard}-{sweep}")
            probs = self.process.predict(
                *root_counts, root.customers, root.tables, 1 / (root.words + 1)
            )
            for depth, (restaurant, parent) in enumerate(dishes.levels):
                dish_counts = (
                    seating.get(f"customers{depth}", dishes.counts),
                    seating[f"tables{depth}"],
                )
                probs = self.process.predict(
                    *dish_counts,
                    total_customers[restaurant],
                    total_tables[restaurant],
                    probs[parent],
                )
            mean_probs += probs / len(roots)
        word_counts = responses["uses"]
        for level in dishes.levels:
            word_counts = word_counts[level.parent]
        senders, dish_indices = self._load_askers(f"dish-askers-{shard}")
        predictions = {
            "batch": senders,
            "log_chance": np.log10(mean_probs).astype(np.float32)[dish_indices],
            "uses": word_counts[dish_indices],
        }
        return self.batches.send(
            shard, self.batches.target_of(mix64(senders)), predictions
        )

    def score_batches(
        self, _: int, predictions: Columns, root: RootTotals
    ) -> pa.RecordBatch:
        """Sum each document's token log probabilities under the model and under an add-half unigram baseline."""
        scored_batches = []
        unigram_total = root.tokens + 0.5 * (root.words + 1)
        for batch_id in np.unique_counts(predictions["batch"]).values:
            batch, batch_mask = (
                self._load(f"batch-{batch_id}"),
                predictions["batch"] == batch_id,
            )
            word_counts, starts = (
                predictions["uses"][batch_mask],
                lengths_to_offsets(batch["length"])[:-1],
            )
            per_ngram = {
                "n_known": (word_counts > 0).astype(np.int64),
                "base_score": np.log10((word_counts + 0.5) / unigram_total),
                "score": predictions["log_chance"][batch_mask].astype(float),
            }
            columns = {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": batch["length"],
            }
            columns |= {
                name: np.add.reduceat(values[batch["answer"]], starts)
                for name, values in per_ngram.items()
            }
            scored_batches.append(pa.record_batch(columns))
        return pa.concat_batches(scored_batches)

    def _seat(
        self,
        shard: int,
        sweep: int,
        dishes: _Dishes,
        table_weights: Sequence[np.ndarray],
    ) -> dict[str, np.ndarray]:
        """Sample and save each level's table counts, longest context first, and return partial totals by key."""
        num_keys = len(dishes.ledger)
        rng = self._random(_DISH_DRAWS, sweep, shard)
        partial_totals = {
            "customers": np.zeros(num_keys, np.int64),
            "tables": np.zeros(num_keys, np.int64),
            "mass": np.zeros(num_keys),
        }
        customers, seating = dishes.counts, {}
        for depth, level, num_parents in _iter_levels_top_down(dishes.levels, num_keys):
            tables = seating[f"tables{depth}"] = self.process.draw_tables(
                customers, table_weights[depth], rng
            )
            level_stats = {"customers": customers, "tables": tables}
            if level is not dishes.levels[-1]:
                level_stats["mass"] = self.process.draw_mass(customers, tables, rng)
                seating |= {
                    f"customers{depth}": customers,
                    f"mass{depth}": level_stats["mass"],
                }
            for name, values in level_stats.items():
                np.add.at(partial_totals[name], level.restaurant, values)
            customers = _sum_by_group(level.parent, tables, num_parents)
        self._save(f"seating-{shard}-{sweep}", seating)
        return partial_totals | {"root_customers": customers}

    def _root_draws(self, sweep: int, root: RootTotals) -> tuple[float, float]:
        """Sample the root's rate and spare mass. Every ledger shard gets the same values."""
        rng = self._random(_ROOT_DRAWS, sweep)
        return self.process.draw_rate(root.tables, rng), self.process.draw_spare_mass(
            root.tables, rng
        )

    def _random(self, *stream: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, *stream])

    def _save_askers(
        self,
        name: str,
        senders: np.ndarray,
        requested_indices: np.ndarray,
        num_entries: int,
    ) -> None:
        """Save the entries each sender requested. Indices are ascending per sender, so they compress well."""
        offsets = find_run_offsets(senders)
        flat_indices = offsets_to_run_ids(offsets) * num_entries + requested_indices
        self._save(
            name,
            {
                "senders": senders[offsets[:-1]],
                "steps": flat_indices,
                "choices": np.array([num_entries]),
            },
        )

    def _load_askers(self, name: str) -> tuple[np.ndarray, np.ndarray]:
        stored = self._load(name)
        run_ids, requested_indices = np.divmod(stored["steps"], stored["choices"][0])
        return stored["senders"][run_ids], requested_indices

    def _save(self, name: str, columns: Columns) -> None:
        write_file(f"{self.folder}/{name}", pack(columns))

    def _load(self, name: str) -> Columns:
        return unpack(read_file(f"{self.folder}/{name}"))


def _tokenise(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return each text's token count, the sorted token hashes, and the codes of each token and its context."""
    words = split_words(texts, NOT_SPACE).lowered()
    lengths = words.counts + 1
    vocabulary, codes = _factorise(
        np.insert(words.hashes(), words.bounds[1:], _BOUNDARY)
    )
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    return (
        lengths,
        vocabulary,
        [
            codes,
            *(
                np.where(positions < lag, 0, np.roll(codes, lag))
                for lag in range(1, order)
            ),
        ],
    )


def _factorise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the index of each input value among them."""
    encoded = pa.array(values).dictionary_encode()
    distinct, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, inverse[encoded.indices.to_numpy()]


def _build_dish_hierarchy(
    columns: Sequence[np.ndarray], vocabulary_size: int
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Return the distinct ``(oldest word, parent dish)`` pairs per context length, and each row's top-level dish."""
    dish_indices = columns[0]
    num_parents = vocabulary_size
    levels = []
    for oldest_word in columns[1:]:
        pairs, dish_indices = np.unique(
            oldest_word * num_parents + dish_indices, return_inverse=True
        )
        levels.append(np.divmod(pairs, num_parents))
        num_parents = len(pairs)
    return levels, dish_indices


def _compute_key_usage(
    levels: Sequence[_Level], counts: np.ndarray, keys: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's training count as a word, and whether it is active (needs resampling in every sweep).

    A dish observed once always has one table. The first key is always active so that every shard runs in each sweep.
    """
    level_counts = counts
    is_active = np.arange(keys) == 0
    for depth, level, num_parents in _iter_levels_top_down(levels, keys):
        is_active[level.restaurant[level_counts > 1]] = True
        if not depth:
            is_active[level.parent[level_counts > 1]] = True
        level_counts = _sum_by_group(level.parent, level_counts, num_parents)
    return level_counts, is_active


def _iter_levels_top_down(
    levels: Sequence[_Level], keys: int
) -> Iterator[tuple[int, _Level, int]]:
    """Yield ``(depth, level, number of parent dishes)`` for each level, longest context first."""
    for depth in reversed(range(len(levels))):
        yield depth, levels[depth], len(levels[depth - 1].parent) if depth else keys


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    totals = np.zeros(num_groups, values.dtype)
    np.add.at(totals, group_ids, values)
    return totals


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.int32) if counts.max() <= np.iinfo(np.int32).max else counts
