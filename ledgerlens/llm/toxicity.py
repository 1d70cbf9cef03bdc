"""Toxicity scoring as expected severity, using ordinal regression on sparse word features.

Features are lower-cased words and their prefixes (stems), which let inflected forms share a weight. Each feature
value is the log-scaled term frequency per thousand words. Weights are non-negative, so benign words cannot offset
abusive ones. Spark counts and selects features on a bounded sample of labelled documents; the fitted model then
scores every document in one pass without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, desc, lit, signum, sqrt, xxhash64

from ledgerlens.llm.arrays import to_list_column, mix64, offsets_to_run_ids
from ledgerlens.llm.batches import rebatch_by_text_size
from ledgerlens.llm.frames import (
    materialise_lookup_table,
    store,
    select_texts,
    sanitise_text,
)
from ledgerlens.llm.ordinal import SparseRows, fit_cumulative_link, level_probabilities
from ledgerlens.llm.words import ALPHANUMERIC, Words, split_words

STEM_BYTES = range(4, 9)
# Smoothing term added to every word count, so that a single word cannot dominate a very short text.
PRIOR_WORDS = 100
# With millions of features, many reach a lower z-score purely by chance.
MIN_Z_SCORE = 4
_SCORES_SCHEMA = (
    "expected_severity double, grade int, toxic_probability double, toxic boolean"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings: at most ``max_rows`` labels, sampled by a seeded hash, and ``max_features`` features."""

    max_rows: int = 20_000
    max_features: int = 2_000
    penalty: float = 0.5
    seed: int = 42


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model with a weight per feature hash and a threshold between adjacent grades. Grade 0 is clean."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def fit_to_grades(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SeverityModel:
    """Fit a model to ``(doc_id, grade)`` labels, where 0 is clean and higher grades are more severe.

    Null grades, negative grades and labels for unknown documents are ignored. Duplicate labels resolve to the
    highest grade. With a single grade the model always predicts it, and with no labels it always predicts 0.
    """
    return _fit(
        *_build_training_set(documents, labels.select("doc_id", "grade"), config),
        config,
    )


def fit_to_flags(
    documents: DataFrame,
    labels: DataFrame,
    max_grade: int = 3,
    config: TrainingConfig = TrainingConfig(),
) -> SeverityModel:
    """Fit a model to binary ``(doc_id, toxic)`` labels, which carry no severity.

    An initial binary fit scores each flagged text. The scores are binned by quantile into grades 1 to
    ``max_grade``, and the final model is fitted to those. See ``fit_to_grades`` for invalid and duplicate labels.
    """
    flags = labels.select("doc_id", signum(col("toxic").cast("int")).alias("grade"))
    features, matrix, grades = _build_training_set(documents, flags, config)
    is_toxic = grades > 0
    if is_toxic.any() and not is_toxic.all():
        scores = matrix.times(fit_cumulative_link(matrix, grades, config.penalty)[0])
        bin_edges = np.quantile(scores[is_toxic], np.arange(1, max_grade) / max_grade)
        grades = np.where(is_toxic, 1 + np.searchsorted(bin_edges, scores), 0)
    return _fit(features, matrix, grades, config)


def score_toxicity(
    documents: DataFrame, model: SeverityModel, toxic_threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, the most likely ``grade``, ``toxic_probability`` and ``toxic``.

    ``toxic`` is true when the probability of a grade above 0 is at least ``toxic_threshold``. Texts are never
    truncated; null and empty ones have no features and get the lowest score. Duplicate rows are each scored, rows
    with a null id are dropped, and other columns are ignored.
    """
    scored = select_texts(documents).select(
        "doc_id", severity_scores("text", model, toxic_threshold).alias("severity")
    )
    return scored.select("doc_id", "severity.*")


def severity_scores(
    text: Column | str, model: SeverityModel, toxic_threshold: float = 0.5
) -> Column:
    """Return the ``score_toxicity`` scores as a struct column, for filtering any table during a scan."""

    @arrow_udf(_SCORES_SCHEMA)
    def severity(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_text_size(
            pa.record_batch({"text": column}) for column in columns
        ):
            scores = _build_feature_matrix(batch["text"], model.features).times(
                model.weights
            )
            grade_probs = level_probabilities(scores, model.thresholds)
            toxic_probs = grade_probs[:, model.grades > 0].sum(axis=1)
            yield pa.record_batch(
                {
                    "expected_severity": grade_probs @ model.grades,
                    "grade": model.grades[grade_probs.argmax(axis=1)].astype(np.int32),
                    "toxic_probability": toxic_probs,
                    "toxic": toxic_probs >= toxic_threshold,
                }
            ).to_struct_array()

    return severity(sanitise_text(text))


def _fit(
    features: np.ndarray, matrix: SparseRows, grades: np.ndarray, config: TrainingConfig
) -> SeverityModel:
    unique_grades, levels = np.unique(grades, return_inverse=True)
    weights, thresholds = fit_cumulative_link(matrix, levels, config.penalty)
    nonzero = weights > 0
    return SeverityModel(
        features[nonzero],
        weights[nonzero],
        thresholds,
        unique_grades if len(unique_grades) else np.zeros(1, int),
    )


def _build_training_set(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, SparseRows, np.ndarray]:
    """Return the selected feature hashes, feature matrix and grades for a sample deduplicated by text."""
    sampled_labels = (
        labels.filter("grade >= 0")
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit(config.seed)), "doc_id")
        .limit(config.max_rows)
    )
    labelled = select_texts(documents).join(
        materialise_lookup_table(sampled_labels), "doc_id"
    )
    sample = store(
        labelled.groupBy("text").agg(
            F.min("doc_id").alias("doc_id"), F.max("grade").alias("grade")
        )
    )
    features = _select_features(sample, config.max_features)

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            matrix = _build_feature_matrix(batch["text"], features)
            offsets = np.searchsorted(matrix.rows, np.arange(batch.num_rows + 1))
            columns = to_list_column(matrix.columns, offsets)
            values = to_list_column(matrix.values, offsets)
            yield batch.select(["doc_id", "grade"]).append_column(
                "columns", columns
            ).append_column("values", values)

    vectors = sample.mapInArrow(
        vectorise, "doc_id long, grade int, columns array<long>, values array<double>"
    )
    table = vectors.toArrow().sort_by("doc_id")
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    rows = pc.list_parent_indices(table["columns"]).to_numpy()
    return (
        features,
        SparseRows(rows, columns, values, (len(table), len(features))),
        table["grade"].to_numpy(),
    )


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most associated with toxicity, ranked by the z-score of their proportion of toxic texts."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            rows, hashes = map(
                np.concatenate, zip(*_hash_features(_words(batch["text"])))
            )
            features, columns = np.unique(hashes, return_inverse=True)
            rows, columns, _ = _count_cells(rows, columns, len(features))
            is_toxic = batch["grade"].to_numpy()[rows] > 0
            yield pa.record_batch(
                {
                    "feature": features,
                    "texts": np.bincount(columns, minlength=len(features)),
                    "toxic": np.bincount(columns[is_toxic], minlength=len(features)),
                }
            )

    base_rate = sample.agg(avg(signum("grade"))).first()[0] or 0.0
    counts = sample.mapInArrow(
        count_features, "feature long, texts long, toxic long"
    ).groupBy("feature")
    feature_scores = counts.agg(
        ((F.sum("toxic") - base_rate * F.sum("texts")) / sqrt(F.sum("texts"))).alias(
            "lean"
        )
    )
    significant = feature_scores.filter(
        col("lean") > MIN_Z_SCORE * math.sqrt(base_rate * (1 - base_rate))
    )
    return (
        significant.orderBy(desc("lean"), "feature")
        .limit(max_features)
        .toArrow()["feature"]
        .to_numpy()
    )


def _words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), ALPHANUMERIC)


def _hash_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hashes for whole words, then for the stems of each length."""
    rows = offsets_to_run_ids(words.bounds)
    yield rows, words.hashes().view(np.int64)
    for stem_bytes in STEM_BYTES:
        eligible = np.flatnonzero(words.ends - words.starts >= stem_bytes)
        stems = replace(
            words,
            starts=words.starts[eligible],
            ends=words.starts[eligible] + stem_bytes,
        )
        yield rows[eligible], mix64(stems.hashes()).view(np.int64)


def _build_feature_matrix(texts: pa.Array, features: np.ndarray) -> SparseRows:
    words, matches = _words(texts), []
    for rows, hashes in _hash_features(words):
        columns = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
        matches.append((rows[columns >= 0], columns[columns >= 0]))
    rows, columns, counts = _count_cells(
        *map(np.concatenate, zip(*matches)), len(features)
    )
    term_freqs = 1000 * counts / (words.counts[rows] + PRIOR_WORDS)
    return SparseRows(rows, columns, np.log1p(term_freqs), (len(texts), len(features)))


def _count_cells(
    rows: np.ndarray, columns: np.ndarray, num_columns: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and occurrence count of each distinct cell, in row-major order."""
    cells, counts = np.unique(rows * num_columns + columns, return_counts=True)
    return *np.divmod(cells, max(num_columns, 1)), counts
