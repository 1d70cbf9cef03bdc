"""Jobs that clean, analyse and load reviews, and compare banks."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from ledgerlens.ml.sentiment import SentimentModel
from ledgerlens.operators import review_reports as reports
from ledgerlens.operators.keywords import top_terms
from ledgerlens.operators.reviews import (
    CLEAN_COLUMNS,
    NEUTRAL_THRESHOLD,
    ReviewValidator,
    with_polarity,
)
from ledgerlens.operators.themes import TopicMatcher, with_theme
from ledgerlens.plans.review_store import ANALYSIS_COLUMNS, load_reviews
from ledgerlens.schema import BANK
from ledgerlens.session import run_in_parallel
from ledgerlens.sources.outputs import VersionedOutput, PipelineRun, Version

# Target fraction of reviews with a sentiment label.
COVERAGE_TARGET = 0.90


def clean_reviews(
    raw_reviews: DataFrame, banks: DataFrame, output: str, run_name: str = ""
) -> Version:
    """Publish valid, deduplicated ``reviews`` (latest row each) and a ``quarantine`` with reasons (Parquet)."""
    validator = ReviewValidator(banks)
    tables = {
        "reviews": validator.clean(raw_reviews),
        "quarantine": validator.rejected(raw_reviews),
    }
    with VersionedOutput(raw_reviews.sparkSession, output).publish(run_name) as version:
        run_in_parallel(
            raw_reviews.sparkSession,
            [partial(version.write_table, *table) for table in tables.items()],
        )
    return version


def with_analysis(
    cleaned: DataFrame,
    model: SentimentModel,
    lexicon: DataFrame,
    neutral_below: float = NEUTRAL_THRESHOLD,
) -> DataFrame:
    """Add model prediction, sentiment and theme columns to cleaned reviews."""
    analysed = with_theme(
        with_polarity(model.classify(cleaned), neutral_below), TopicMatcher(lexicon)
    )
    return analysed.select(*CLEAN_COLUMNS, *ANALYSIS_COLUMNS)


def analyse_reviews(
    cleaned: DataFrame,
    model: SentimentModel,
    lexicon: DataFrame,
    output: str,
    run_name: str = "",
    neutral_below: float = NEUTRAL_THRESHOLD,
) -> Version:
    """Publish the analysed ``reviews`` (Parquet), six CSV reports on them and ``manifest.json``."""
    spark = cleaned.sparkSession
    with VersionedOutput(spark, output).publish(run_name) as version:
        analysed = version.write_table(
            "reviews", with_analysis(cleaned, model, lexicon, neutral_below)
        )
        builders = {
            "review_report": lambda: analysed.drop("collected_at"),
            "bank_sentiment": lambda: reports.sentiment_shares(analysed),
            "bank_rating_sentiment": lambda: reports.rating_alignment(analysed),
            "bank_themes": lambda: reports.theme_shares(analysed),
            "bank_keywords": lambda: top_terms(analysed, lexicon),
            "bank_negative_keywords": lambda: top_terms(
                analysed.filter("sentiment_label = 'negative'"), lexicon
            ),
        }

        def write_report(name: str) -> int:
            return version.write_csv(name, builders[name]()).count()

        row_counts = run_in_parallel(
            spark, [partial(write_report, name) for name in builders]
        )
        review_count, labelled_count = analysed.agg(
            count("*"), count("sentiment_label")
        ).first()
        manifest = {
            "reviews": review_count,
            "report_rows": dict(zip(builders, row_counts)),
            "sentiment_model": model.name,
            "neutral_below": neutral_below,
            "sentiment_coverage": (
                labelled_count / review_count if review_count else None
            ),
            "coverage_target": COVERAGE_TARGET,
            "coverage_met": labelled_count >= COVERAGE_TARGET * review_count,
        }
        version.write_json("manifest.json", manifest)
    return version


def publish_insights(
    stored_reviews: DataFrame,
    banks: DataFrame,
    lexicon: DataFrame,
    output: str,
    run_name: str = "",
) -> Version:
    """Publish ``bank_comparison`` and the source tables for the five charts (CSV), for known banks only."""
    spark = stored_reviews.sparkSession
    reviews = with_polarity(stored_reviews)
    builders = {
        "satisfaction_drivers": lambda: reports.satisfaction_drivers(
            reviews, TopicMatcher(lexicon, "driver")
        ),
        "pain_points": lambda: reports.pain_points(reviews, TopicMatcher(lexicon)),
        "sentiment_distribution": lambda: reports.sentiment_shares(reviews).drop(
            "overall_reviews", "overall_share"
        ),
        "rating_distribution": lambda: reports.rating_distribution(reviews, banks),
        "monthly_sentiment": lambda: reports.monthly_sentiment(reviews),
    }
    with VersionedOutput(spark, output).publish(run_name) as version:

        def write_report(name: str) -> DataFrame:
            return version.write_csv(
                name, builders[name]().join(banks, BANK, "left_semi")
            )

        drivers, pain_points, *_ = run_in_parallel(
            spark, [partial(write_report, name) for name in builders]
        )
        scorecard = reports.bank_scorecard(reviews, banks)
        version.write_csv(
            "bank_comparison", reports.bank_comparison(scorecard, drivers, pain_points)
        )
    return version


def run_review_jobs(
    raw_reviews: DataFrame,
    banks: DataFrame,
    model: SentimentModel,
    lexicon: DataFrame,
    output: str,
    run_name: str,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Run the ``cleaned``, ``analysis``, ``store`` and ``insights`` stages in order, publishing under ``output``.

    Returns the bank comparison with the number of reviews that this run inserted and updated. Insights are
    published only if the load passes verification. Rerunning with the same ``run_name`` resumes from the
    first incomplete stage. ``initial`` seeds the store if it does not exist yet.
    """
    run = PipelineRun(raw_reviews.sparkSession, output, run_name)
    cleaned = run.stage(
        "cleaned", lambda folder: clean_reviews(raw_reviews, banks, folder, run_name)
    )
    analysis = run.stage(
        "analysis",
        lambda folder: analyse_reviews(
            cleaned.read_table("reviews"), model, lexicon, folder, run_name
        ),
    )
    store = run.stage(
        "store",
        lambda folder: load_reviews(
            analysis.read_table("reviews"), banks, lexicon, folder, run_name, initial
        ),
    )
    stored_reviews = store.read_table("reviews")
    insights = run.stage(
        "insights",
        lambda folder: publish_insights(
            stored_reviews, store.read_table("banks"), lexicon, folder, run_name
        ),
    )
    merge_counts = stored_reviews.groupBy(BANK).agg(
        *[
            count_if(col("merge_action") == action).alias(f"{action}_reviews")
            for action in ("inserted", "updated")
        ]
    )
    return (
        insights.read_csv("bank_comparison")
        .join(merge_counts, BANK, "left")
        .fillna(0, merge_counts.columns[1:])
    )
