"""Queries for cleaning, classifying and loading app reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ledgerlens.ml.pretrained import load_stored_model
from ledgerlens.ml.sentiment import WordWeightModel, learn_word_weights
from ledgerlens.operators.reviews import (
    ReviewValidator,
    integrity_report,
    with_polarity,
)
from ledgerlens.operators.sampling import with_split
from ledgerlens.operators.themes import THEME_COLUMNS, TopicMatcher, with_theme
from ledgerlens.plans import review_store
from ledgerlens.plans import reviews as jobs
from ledgerlens.schema import RAW_REVIEW_SCHEMA
from ledgerlens.sources.scratch import materialize, create_scratch_dir
from ledgerlens.sources.tables import repartition_small_scan, read_table


def review_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate raw reviews, returning one current record per review."""
    banks_df = read_table(spark, data_dir, "banks")
    version = jobs.clean_reviews(
        _read_raw_reviews(spark, data_dir),
        banks_df,
        create_scratch_dir(spark, "cleaned"),
    )
    return version.read_table("reviews")


def review_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by app and rejection reason to help detect a broken collector."""
    return ReviewValidator(read_table(spark, data_dir, "banks")).rejections_by_app(
        _read_raw_reviews(spark, data_dir)
    )


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sentiment for every collected review version with the supplied word-weight model."""
    predictions_df = _load_pretrained_model(spark, data_dir).classify(
        repartition_small_scan(_read_raw_reviews(spark, data_dir))
    )
    return predictions_df.select(
        "review_id", "collected_at", "words_read", "model_label", "sentiment_score"
    ).distinct()


def review_sentiment_pretrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sentiment for every collected review version with the supplied language model."""
    predictions_df = load_stored_model(
        read_table(spark, data_dir, "language_model")
    ).classify(_read_raw_reviews(spark, data_dir))
    return predictions_df.select(
        "review_id", "collected_at", "model_label", "sentiment_score"
    ).distinct()


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on 80% of the stored sentiment labels and return predictions for both splits."""
    is_positive = expr("int(sentiment_label = 'positive')")
    labelled_df = with_polarity(
        read_table(spark, data_dir, "stored_reviews"), neutral_below=float("-inf")
    )
    split_df = with_split(
        labelled_df.withColumn("is_positive", is_positive), "review_id", "is_positive"
    )
    model = learn_word_weights(
        split_df.filter("split_name = 'train'"), col("is_positive") == 1
    )
    return model.classify(split_df).selectExpr(
        "review_id",
        "if(is_positive = 1, 'POSITIVE', 'NEGATIVE') AS true_label",
        "split_name",
        "model_label AS predicted_label",
        "sentiment_score AS confidence",
    )


def sentiment_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stored review as positive, negative or neutral and compute its signed polarity."""
    labelled_df = with_polarity(read_table(spark, data_dir, "stored_reviews"))
    return labelled_df.select(
        "review_id", "bank_id", "sentiment_label", "sentiment_polarity"
    )


def theme_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a theme to each stored review, including its score and matched keywords."""
    matcher = TopicMatcher(read_table(spark, data_dir, "review_lexicon"))
    stored_df = repartition_small_scan(read_table(spark, data_dir, "stored_reviews"))
    return with_theme(stored_df, matcher).select("review_id", *THEME_COLUMNS)


def review_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run key and rating integrity checks on the bank, stored review and incoming review tables."""
    banks_df = read_table(spark, data_dir, "banks")
    stored_df = read_table(spark, data_dir, "stored_reviews")
    return integrity_report(banks_df, stored_df, _read_raw_reviews(spark, data_dir))


def review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an upsert of cleaned reviews into the stored reviews, including each row's merge action."""
    stored_df = read_table(spark, data_dir, "stored_reviews")
    version = review_store.preview_merge(
        _read_cleaned_reviews(spark, data_dir),
        stored_df,
        create_scratch_dir(spark, "merged"),
    )
    return version.read_table("reviews")


def review_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job and read back its CSV report of each cleaned review's sentiment and theme."""
    lexicon_df = read_table(spark, data_dir, "review_lexicon")
    model = _load_pretrained_model(spark, data_dir)
    version = jobs.analyse_reviews(
        _read_cleaned_reviews(spark, data_dir),
        model,
        lexicon_df,
        create_scratch_dir(spark, "analysis"),
    )
    return version.read_csv("review_report")


def review_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse the collected reviews, load them into a copy of the review table and return that copy."""
    lexicon_df = read_table(spark, data_dir, "review_lexicon")
    version = review_store.load_reviews(
        materialize(
            jobs.with_analysis(
                _read_cleaned_reviews(spark, data_dir),
                _load_pretrained_model(spark, data_dir),
                lexicon_df,
            )
        ),
        read_table(spark, data_dir, "banks"),
        lexicon_df,
        create_scratch_dir(spark, "store"),
        initial=read_table(spark, data_dir, "stored_reviews"),
    )
    return version.read_table("reviews").select(*review_store.STORED_COLUMNS)


def review_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all review jobs and return the bank comparison with inserted and updated review counts."""
    return jobs.run_review_jobs(
        _read_raw_reviews(spark, data_dir),
        read_table(spark, data_dir, "banks"),
        _load_pretrained_model(spark, data_dir),
        read_table(spark, data_dir, "review_lexicon"),
        create_scratch_dir(spark, "reviews"),
        "report",
        initial=read_table(spark, data_dir, "stored_reviews"),
    )


def _read_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_reviews", RAW_REVIEW_SCHEMA)


def _read_cleaned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return ReviewValidator(read_table(spark, data_dir, "banks")).clean(
        _read_raw_reviews(spark, data_dir)
    )


def _load_pretrained_model(spark: SparkSession, data_dir: str) -> WordWeightModel:
    return WordWeightModel(read_table(spark, data_dir, "sentiment_weights"))
