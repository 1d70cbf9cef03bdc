"""Corpus pipeline: remove toxic documents, duplicate lines, near duplicates and benchmark passages, then tokenise.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables. All stages except the last preserve their input columns. The first stage drops rows with a null
``doc_id``, and the third deduplicates by ``doc_id``. Documents with null or empty text are kept and produce no
tokens; a document is dropped if a stage removes all of its text.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct, when, xxhash64

from ledgerlens.llm.bpe import encode_documents, load_ranks
from ledgerlens.llm.decontamination import decontaminate
from ledgerlens.llm.frames import (
    eager_shuffle_cleanup,
    materialise_lookup_table,
    sanitise_text,
)
from ledgerlens.llm.jaccard_join import find_near_duplicates
from ledgerlens.llm.line_dedup import deduplicate_lines
from ledgerlens.llm.toxicity import fit_to_flags, severity_scores
from ledgerlens.llm.vocabularies import BYTE_RANKS_FILE, tokenizer_path
from ledgerlens.sources.scratch import create_scratch_dir, scratch_scope
from ledgerlens.sources.tables import read_table

MAX_BENCHMARK_SHARE = 0.5
ARROW_BATCH_BYTES = 2 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _with_arrow_batch_limit(stage: Callable) -> Callable:
    """Cap the Arrow batch size unless already configured, since the JVM and Python each buffer several batches.

    The setting is not restored, because a stage's result is evaluated lazily after the stage returns.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
            spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_arrow_batch_limit
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a severity model on the labelled documents and drop the documents it classifies as toxic."""
    model = fit_to_flags(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return docs.filter("doc_id IS NOT NULL").filter(
        ~severity_scores("text", model)["toxic"]
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line."""
    cleaned_df = deduplicate_lines(docs, carry=_passthrough_struct())
    return _with_cleaned_texts(cleaned_df.filter(r"n_removed = 0 OR text RLIKE '\\S'"))


@_with_arrow_batch_limit
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    duplicate_ids_df = materialise_lookup_table(
        find_near_duplicates(docs).filter("is_duplicate").select("doc_id")
    )
    rows_df = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", struct("*").alias("row")
    )
    return (
        _deduplicate_by_id(rows_df)
        .join(duplicate_ids_df, "doc_id", "left_anti")
        .select("row.*")
    )


@_with_arrow_batch_limit
def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents that are mostly contaminated."""
    cleaned_df = decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), carry=_passthrough_struct()
    )
    return _with_cleaned_texts(
        cleaned_df.filter(col("n_hit") <= MAX_BENCHMARK_SHARE * col("n_words"))
    )


@_with_arrow_batch_limit
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document with byte-level BPE, returning ``doc_id``, ``n_tokens`` and ``token_ids``."""
    return encode_documents(docs, load_ranks(tokenizer_path(BYTE_RANKS_FILE)))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each output to the shared checkpoint directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{create_scratch_dir(spark, name)}/documents"
        with scratch_scope(), eager_shuffle_cleanup(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the row per ``doc_id`` whose text the Jaccard join compared. No text is shuffled if ids are unique."""
    duplicate_ids_df = materialise_lookup_table(
        df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids_df.isEmpty():
        return df
    min_hash_row = min_by("row", xxhash64(sanitise_text("row.text"))).alias("row")
    deduplicated_df = (
        df.join(duplicate_ids_df, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(min_hash_row)
    )
    return df.join(duplicate_ids_df, "doc_id", "left_anti").union(deduplicated_df)


def _passthrough_struct() -> Column:
    """Pack all columns into a struct to avoid name collisions, replacing ``text`` with a not-null flag."""
    return struct("*").withField("text", col("text").isNotNull())


def _with_cleaned_texts(cleaned_df: DataFrame) -> DataFrame:
    row = col("carried").withField("text", when(col("carried.text"), col("text")))
    return cleaned_df.select(row.alias("row")).select("row.*")
