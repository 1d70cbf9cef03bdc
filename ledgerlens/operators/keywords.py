"""Keyword extraction (unigrams and bigrams) from each bank's reviews."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    size,
    when,
    xxhash64,
)

from ledgerlens.functions.text import bigrams, words
from ledgerlens.operators.joins import join_table
from ledgerlens.operators.lookup import Lookup
from ledgerlens.schema import BANK
from ledgerlens.session import partitions_for, shuffle_partitions
from ledgerlens.sources.scratch import materialize

TOP_TERMS = 20
MIN_DOC_FREQUENCY = 0.02
SKETCH_CELLS = 1 << 15
WEIGHTS_PER_TASK = 400_000
TERMS_PER_TASK = 1_000_000


def with_terms(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``terms``: the tokens left after stop word removal, followed by their bigrams."""
    stop_words = (
        lexicon.filter("list_kind = 'stop'")
        .select(explode(words("keyword")).alias("key"))
        .distinct()
    )
    with_stop_flags = Lookup(stop_words.withColumn("value", lit(True))).each(
        reviews.withColumn("_words", words("review_text")), col("_words"), "_stops"
    )
    filtered_tokens = expr(
        "array_compact(zip_with(_words, _stops, (word, is_stop) -> if(is_stop, NULL, word)))"
    )
    return with_stop_flags.withColumn("_kept", filtered_tokens).select(
        *reviews.columns, concat("_kept", bigrams("_kept")).alias("terms")
    )


def top_terms(
    reviews: DataFrame, lexicon: DataFrame, top: int = TOP_TERMS
) -> DataFrame:
    """Return each bank's ``top`` terms by mean TF-IDF, using smoothed IDF and per-review L2 normalization."""
    spark = reviews.sparkSession
    texts = materialize(
        with_terms(reviews.select(BANK, "review_id", "review_text"), lexicon).drop(
            "review_text"
        )
    )
    bank_key = col(BANK).cast("string")
    review_counts = Lookup(
        reviews.groupBy(bank_key.alias("key")).agg(expr("count(*) AS value"))
    )

    # Size partitions explicitly: a task holds up to one row per term occurrence, far exceeding Spark's size estimate.
    num_occurrences = texts.agg(F.sum(size("terms"))).first()[0] or 0
    partitions = partitions_for(spark, num_occurrences, WEIGHTS_PER_TASK)
    vocabulary = materialize(
        review_counts.one(
            _document_frequencies(texts, partitions), {"bank_reviews": bank_key}
        )
    )
    occurrences = join_table(
        texts.selectExpr(BANK, "review_id", "explode_outer(terms) AS term"),
        vocabulary,
        [BANK, "term"],
        key_rows="reviews",
        spread_by=["review_id"],
        partitions=partitions,
    )
    # Partition by review so that the term frequencies and the L2 norm share one shuffle.
    weights = (
        occurrences.repartition(partitions, "review_id")
        .groupBy("review_id", BANK, "term", "reviews", "bank_reviews")
        .agg(expr("count(*) * (ln((1 + bank_reviews) / (1 + reviews)) + 1) AS weight"))
        .selectExpr(
            "*",
            "weight / sqrt(sum(weight * weight) OVER (PARTITION BY review_id)) AS unit_weight",
        )
    )
    if vocabulary.count() > shuffle_partitions(spark) * TERMS_PER_TASK:
        weights = _top_term_weight_sums(weights, partitions, top)
    scores = weights.groupBy(BANK, "term", "reviews").agg(
        expr("sum(unit_weight) / max(bank_reviews) AS score")
    )
    # Spark applies the rank limit in every task before the shuffle, so no task receives a bank's full vocabulary.
    rank = _rank(col("score"), BANK)
    return scores.select(
        BANK, "term", rank.alias("term_rank"), "reviews", "score"
    ).filter(col("term_rank") <= top)


def common_terms(
    reviews: DataFrame, lexicon: DataFrame, min_doc_frequency: float = MIN_DOC_FREQUENCY
) -> DataFrame:
    """Return the terms that appear in at least a ``min_doc_frequency`` fraction of a bank's reviews.

    To avoid counting the full vocabulary, the first pass counts ``SKETCH_CELLS`` hash buckets per bank. A bucket's
    count is an upper bound for its terms, so the second pass counts only terms in frequent buckets and is still exact.
    """
    review_terms = with_terms(reviews.select(BANK, "review_id", "review_text"), lexicon)
    review_terms = review_terms.selectExpr(
        BANK, "review_id", "explode(array_distinct(terms)) AS term"
    )
    review_terms = review_terms.withColumn(
        "cell", pmod(F.hash("term"), lit(SKETCH_CELLS))
    )
    bank_key = col(BANK).cast("string")
    review_counts = Lookup(
        reviews.groupBy(bank_key.alias("key")).agg(expr("count(*) AS value"))
    )
    buckets = review_counts.one(
        review_terms.groupBy(BANK, "cell").agg(expr("count(*) AS reviews")),
        {"bank_reviews": bank_key},
    )
    is_common = col("reviews") / col("bank_reviews") >= min_doc_frequency
    buckets = materialize(buckets.filter(is_common))
    candidates = join_table(
        review_terms,
        buckets,
        [BANK, "cell"],
        key_rows="reviews",
        spread_by=["review_id"],
    )
    counts = candidates.groupBy(BANK, "term", "bank_reviews").agg(
        expr("count(*) AS reviews")
    )
    return counts.filter(is_common).select(BANK, "term", "reviews", "bank_reviews")


def _document_frequencies(texts: DataFrame, partitions: int) -> DataFrame:
    """Count the reviews containing each term per bank, using ``partitions`` tasks.

    Each task pre-aggregates one block of reviews, so even the most frequent term is shuffled only once per block.
    """
    block_id = pmod(F.hash("review_id"), lit(partitions))
    blocks = texts.select(BANK, "terms", block_id.alias("block")).repartitionById(
        partitions, "block"
    )
    review_terms = blocks.selectExpr(
        "block", BANK, "explode(array_distinct(terms)) AS term"
    )
    partial_counts = review_terms.groupBy("block", BANK, "term").agg(
        expr("count(*) AS reviews")
    )
    return (
        partial_counts.repartition(partitions, BANK, "term")
        .groupBy(BANK, "term")
        .agg(expr("sum(reviews) AS reviews"))
    )


def _top_term_weight_sums(weights: DataFrame, partitions: int, top: int) -> DataFrame:
    """Sum ``unit_weight`` per term in ``partitions`` tasks, keeping the candidates for each bank's ``top`` terms.

    Terms frequent enough to cause skew are salted into partial sums. Each is ranked separately, so all are kept.
    """
    num_salts = ceil(col("reviews") * 4 / WEIGHTS_PER_TASK)
    partial_sums = (
        weights.withColumn("part", pmod(xxhash64("review_id"), num_salts))
        .repartition(partitions, BANK, "term", "part")
        .groupBy(BANK, "term", "part", "reviews", "bank_reviews")
        .agg(expr("sum(unit_weight) AS unit_weight"))
    )
    rank = _rank(
        expr("unit_weight / bank_reviews"),
        BANK,
        "part",
        when(num_salts > 1, col("term")),
    )
    return partial_sums.withColumn("place", rank).filter(col("place") <= top)


def _rank(score: Column, *partition_by: Column | str) -> Column:
    return row_number().over(
        Window.partitionBy(*partition_by).orderBy(F.round(score, 9).desc(), "term")
    )
