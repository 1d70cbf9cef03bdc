"""Document scoring with a hierarchical Pitman-Yor n-gram model (Teh, 2006) trained on the corpus itself.

Every training token is counted, and neither the vocabulary nor the n-grams are pruned or broadcast. This module
chains the steps of ``franchise`` into Spark jobs: one to count, one per Gibbs sweep, and one to score. Only the
root restaurant's five totals are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from ledgerlens.llm.batches import rebatch_by_text_size
from ledgerlens.llm.frames import (
    eager_shuffle_cleanup,
    store,
    total_text_bytes,
    select_texts,
)
from ledgerlens.llm.franchise import (
    ROOT_TOTALS_SCHEMA,
    SCORES_SCHEMA,
    Franchise,
    RootTotals,
)
from ledgerlens.llm.parcels import FAN_OUT, PARCEL_SCHEMA, Route
from ledgerlens.llm.pitman_yor import PitmanYor
from ledgerlens.session import shuffle_partitions
from ledgerlens.sources import files
from ledgerlens.sources.scratch import create_scratch_dir

SHARD_BYTES = 12 << 20
# Results are routed back to each batch by a hash of its id. Extra addresses make collisions rare.
_ADDRESSES_PER_BATCH = 8


@dataclass(frozen=True)
class SamplingConfig:
    """Gibbs sampling settings: the n-gram ``order``, the prior, burn-in sweeps and the ``samples`` to average."""

    order: int = 2
    process: PitmanYor = PitmanYor()
    burn_in: int = 3
    samples: int = 3
    seed: int = 42

    def __post_init__(self):
        if self.order < 2 or self.samples < 1 or self.burn_in < 0:
            raise ValueError(
                "order must be at least 2, samples at least 1 and burn_in at least 0"
            )


def score_documents(
    documents: DataFrame,
    held_out: Column,
    sampling: SamplingConfig = SamplingConfig(),
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false, and score all rows.

    Texts are tokenised on ASCII whitespace, with A-Z lower-cased and one end-of-text token appended. Each output
    row has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (the log10 probability under an add-half unigram model), ``score`` (under this model) and
    ``perplexity``. Out-of-vocabulary words share one vocabulary entry. Scores are deterministic for a given seed
    and input partitioning.

    A null or empty text has only the end-of-text token, and texts are never truncated. A null ``held_out`` is
    treated as true; with no training rows, every token is out of vocabulary and has probability 1. Duplicate rows
    are each counted and scored, rows with a null id are dropped, and other columns are ignored.
    """
    texts = select_texts(documents, held_out=coalesce(held_out, lit(True)))
    num_shards = max(1, math.ceil(total_text_bytes(texts) / shard_bytes))
    spark = documents.sparkSession
    route = Route(num_shards, fan_out)
    franchise = Franchise(
        folder=files.qualified_uri(spark, create_scratch_dir(spark, "franchise")),
        order=sampling.order,
        process=sampling.process,
        seed=sampling.seed,
        batches=Route(_ADDRESSES_PER_BATCH * num_shards, fan_out),
        dishes=route,
        ledger=route,
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_id, batch in enumerate(
            rebatch_by_text_size(batches, shard_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            yield franchise.count_batch(batch_id, batch)

    # Sort so that a retried task produces the same batches.
    ngrams = texts.sortWithinPartitions("doc_id", "held_out", "text").mapInArrow(
        count_ngrams, PARCEL_SCHEMA
    )
    partial_counts = route.deliver(ngrams, franchise.open_dishes, PARCEL_SCHEMA)
    shard_totals = store(
        route.deliver(partial_counts, franchise.open_ledger, ROOT_TOTALS_SCHEMA)
    )
    root_totals = _sum_root_totals(shard_totals)
    totals_by_sweep = {}
    for sweep in range(1, sampling.burn_in + sampling.samples + 1):
        draws = _map_shards(
            shard_totals, partial(franchise.offer_draws, sweep=sweep, root=root_totals)
        )
        partial_counts = route.deliver(
            draws, partial(franchise.reseat, sweep=sweep), PARCEL_SCHEMA
        )
        root_totals = _sum_root_totals(
            route.deliver(
                partial_counts,
                partial(franchise.total, sweep=sweep, root=root_totals),
                ROOT_TOTALS_SCHEMA,
            )
        )
        if sweep > sampling.burn_in:
            totals_by_sweep[sweep] = root_totals

    seatings = _map_shards(
        shard_totals, partial(franchise.offer_seatings, sweeps=list(totals_by_sweep))
    )
    predictions = route.deliver(
        seatings, partial(franchise.predict, roots=totals_by_sweep), PARCEL_SCHEMA
    )
    return franchise.batches.deliver(
        predictions, partial(franchise.score_batches, root=root_totals), SCORES_SCHEMA
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(root_totals.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _map_shards(
    shard_totals: DataFrame, shard_fn: Callable[[int], pa.RecordBatch]
) -> DataFrame:
    shards = shard_totals.select(col("shard").cast("int"))
    shards = shards.repartitionById(
        shuffle_partitions(shard_totals.sparkSession), "shard"
    )
    return shards.groupBy("shard").applyInArrow(
        lambda group: pa.table(shard_fn(group["shard"][0].as_py())), PARCEL_SCHEMA
    )


def _sum_root_totals(totals: DataFrame) -> RootTotals:
    with eager_shuffle_cleanup(totals.sparkSession):
        (row,) = totals.agg(*map(F.sum, RootTotals._fields)).collect()
    return RootTotals(*(value or 0 for value in row))
