"""Per-bank analytics queries over the stored reviews."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import keywords
from ledgerlens.operators import review_reports as reports
from ledgerlens.operators.reviews import with_polarity
from ledgerlens.operators.themes import TopicMatcher
from ledgerlens.plans.reviews import publish_insights
from ledgerlens.sources.scratch import create_scratch_dir
from ledgerlens.sources.tables import repartition_small_scan, read_table


def sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review sentiment distribution, per bank and overall."""
    return reports.sentiment_shares(_reviews(spark, data_dir))


def theme_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each theme's review count, share and mean polarity, per bank and overall."""
    return reports.theme_shares(
        _read_reviews(spark, data_dir), TopicMatcher(_read_lexicon(spark, data_dir))
    )


def leading_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's most frequent theme, excluding generic feedback that would otherwise mask it."""
    return reports.leading_issue(
        _read_reviews(spark, data_dir), TopicMatcher(_read_lexicon(spark, data_dir))
    )


def rating_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare text sentiment with star ratings for each bank."""
    return reports.rating_alignment(_reviews(spark, data_dir))


def bank_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare banks by review count, mean rating, sentiment shares and mean polarity."""
    return reports.bank_scorecard(
        _reviews(spark, data_dir), read_table(spark, data_dir, "banks")
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the star rating distribution for each bank."""
    stored_df = read_table(spark, data_dir, "stored_reviews")
    return reports.rating_distribution(stored_df, read_table(spark, data_dir, "banks"))


def monthly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review sentiment by bank and month."""
    return reports.monthly_sentiment(_reviews(spark, data_dir))


def monthly_issue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track monthly complaints by bank and specific theme to help detect app release regressions."""
    return reports.monthly_issue_trend(
        _read_reviews(spark, data_dir), TopicMatcher(_read_lexicon(spark, data_dir))
    )


def satisfaction_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the satisfaction drivers in each bank's positive reviews."""
    return reports.satisfaction_drivers(
        _read_reviews(spark, data_dir),
        TopicMatcher(_read_lexicon(spark, data_dir), "driver"),
    )


def pain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the complaint themes in each bank's negative reviews."""
    return reports.pain_points(
        _read_reviews(spark, data_dir), TopicMatcher(_read_lexicon(spark, data_dir))
    )


def tfidf_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's top 20 words and phrases by TF-IDF score."""
    return keywords.top_terms(
        _read_reviews(spark, data_dir), _read_lexicon(spark, data_dir)
    )


def negative_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 words and phrases by TF-IDF score in each bank's negative reviews."""
    return keywords.top_terms(
        _read_negative_reviews(spark, data_dir), _read_lexicon(spark, data_dir)
    )


def complaint_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms in at least 2% of each bank's negative reviews, using a sketch to select candidates."""
    frequent_terms_df = keywords.common_terms(
        _read_negative_reviews(spark, data_dir), _read_lexicon(spark, data_dir)
    )
    return frequent_terms_df.withColumnRenamed("bank_reviews", "negative_reviews")


def review_insights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the insights job and return its comparison, with each bank's top satisfaction driver and pain point."""
    stored_df = read_table(spark, data_dir, "stored_reviews")
    banks_df = read_table(spark, data_dir, "banks")
    version = publish_insights(
        stored_df,
        banks_df,
        _read_lexicon(spark, data_dir),
        create_scratch_dir(spark, "insights"),
    )
    return version.read_csv("bank_comparison")


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_polarity(read_table(spark, data_dir, "stored_reviews"))


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_polarity(
        repartition_small_scan(read_table(spark, data_dir, "stored_reviews"))
    )


def _read_negative_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_reviews(spark, data_dir).filter("sentiment_label = 'negative'")


def _read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_lexicon")
