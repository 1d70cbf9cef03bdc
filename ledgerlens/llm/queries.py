"""Queries that run each corpus operator on a directory of Parquet tables, as functions of ``(spark, data_dir)``.

Most queries return digests instead of texts and token ids, so that two runs are cheap to compare. Queries that write
files use a scratch directory; call the operator directly to keep the output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from ledgerlens.llm.bpe import decode_documents, encode_documents, load_ranks
from ledgerlens.llm.decontamination import decontaminate
from ledgerlens.llm.jaccard_join import find_near_duplicates
from ledgerlens.llm.language_model import score_documents
from ledgerlens.llm.line_dedup import deduplicate_lines
from ledgerlens.llm.neighbours import build_index, nearest_neighbours
from ledgerlens.llm.substring_dedup import deduplicate_substrings
from ledgerlens.llm.token_store import write_token_store
from ledgerlens.llm.toxicity import fit_to_flags, score_toxicity
from ledgerlens.llm.vocabularies import (
    BYTE_RANKS_FILE,
    WORD_TOKENIZER_FILE,
    tokenizer_path,
)
from ledgerlens.llm.warc import page_index, read_archives, write_archives
from ledgerlens.sources.scratch import create_scratch_dir
from ledgerlens.sources.tables import read_table

END_OF_DOCUMENT_ID = 1
QUERY_STRIDE = 100
FOLDS, HELD_OUT_FOLD = 5, 1


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity with a model trained on the toxicity flags in ``labels``."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(
        documents, fit_to_flags(documents, read_table(spark, data_dir, "labels"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark item, and hash the matching item ids."""
    cleaned = decontaminate(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance two of an earlier line."""
    return deduplicate_lines(read_table(spark, data_dir, "documents"))


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as wavelet-matrix shards, then read back and summarise each document."""
    documents = read_table(spark, data_dir, "documents")
    output_dir = create_scratch_dir(spark, "tokens")
    store = write_token_store(
        documents,
        output_dir,
        tokenizer_path(WORD_TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, then read them back with the fault-tolerant reader and index them."""
    output_dir = create_scratch_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    return page_index(read_archives(spark, output_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages duplicated from an earlier document, and hash the remaining text."""
    cleaned = deduplicate_substrings(
        read_table(spark, data_dir, "documents"), keep_layout=False
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and hash both the token ids and the decoded bytes."""
    ranks = load_ranks(tokenizer_path(BYTE_RANKS_FILE))
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"), ranks, packed=True
    )
    return decode_documents(encoded, ranks).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of every hundredth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's probability and perplexity under a model trained on four of five folds."""
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    return score_documents(read_table(spark, data_dir, "documents"), is_held_out)
