"""Command-line interface. Each command is a function whose keyword arguments define its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.ml.forest import MAX_ROWS
from ledgerlens.ml.models import CHAMPION, load_model, load_models
from ledgerlens.ml.pretrained import MODEL_COLUMNS, load_onnx_model, load_stored_model
from ledgerlens.ml.segments import CLUSTERS
from ledgerlens.ml.sentiment import SentimentModel, WordWeightModel
from ledgerlens.ml.tuning import (
    FULL_GRID,
    LOGISTIC_GRID,
    ONE_PER_FAMILY,
    with_forest_rows,
)
from ledgerlens.operators.metrics import usable_scores
from ledgerlens.operators.profiles import customer_profiles
from ledgerlens.plans import (
    features,
    ingest,
    review_store,
    risk_chain,
    scoring,
    training,
)
from ledgerlens.plans import reviews as review_jobs
from ledgerlens.plans.profile_store import ProfileStore
from ledgerlens.queries.catalogue import REPORTS
from ledgerlens.schema import (
    CUSTOMER,
    PAYMENT_SCHEMA,
    PREDICTOR_TYPES,
    RAW_REVIEW_SCHEMA,
    REQUEST_SCHEMA,
    RISK_THRESHOLD,
)
from ledgerlens.session import build_session
from ledgerlens.sources.outputs import VersionedOutput, Version
from ledgerlens.sources.scratch import materialize
from ledgerlens.sources.tables import (
    read_csv,
    read_raw_csv_records,
    read_parquet,
    read_request_lines,
    with_row_position,
)
from ledgerlens.streaming.payments import (
    FeedQuality,
    LiveProfiles,
    LiveRisk,
    TransactionIngest,
)
from ledgerlens.streaming.requests import LiveScoring, ScoringMonitor
from ledgerlens.streaming.reviews import LiveReviews, LiveSentiment
from ledgerlens.streaming.runner import read_parquet_stream, read_request_stream

MAX_DISPLAY_ROWS = 50
GRIDS = {"full": FULL_GRID, "logistic": LOGISTIC_GRID, "quick": ONE_PER_FAMILY}
STREAMING_TABLES = {
    "update-profiles": ProfileStore,
    "stream-transactions": TransactionIngest,
    "stream-feed-quality": FeedQuality,
    "stream-profiles": LiveProfiles,
    "stream-risk": LiveRisk,
    "stream-scoring": LiveScoring,
    "stream-monitor": ScoringMonitor,
    "stream-reviews": LiveReviews,
    "stream-sentiment": LiveSentiment,
}
OPTIONS = {
    "alias": {"help": "which saved model to use"},
    "analysed": {"help": "the reviews table of analyse-reviews"},
    "banks": {"help": "Parquet table of banks"},
    "cleaned": {"help": "the reviews table of clean-reviews"},
    "clusters": {"help": "number of RFM segments", "type": int},
    "data": {"help": "folder of Parquet tables"},
    "deliveries": {"help": "a transaction CSV file, or a folder of them"},
    "delivery": {
        "help": "name of this delivery; a name that was applied before changes nothing"
    },
    "every": {
        "help": "batch interval, such as '1 minute'; without it, drain the inbox and stop"
    },
    "feature_file": {
        "help": "the customer_features of build-features, instead of --payments"
    },
    "forest_rows": {
        "help": "the most labelled rows that a forest is fitted on",
        "type": int,
    },
    "grid": {"help": "the candidates to tune", "choices": GRIDS},
    "inbox": {"help": "folder in which the files arrive"},
    "initial": {"help": "Parquet table of reviews that a new store starts from"},
    "input_format": {
        "help": "how the requests are stored",
        "choices": ("parquet", "jsonl"),
    },
    "job": {"help": "the command that keeps the table", "choices": STREAMING_TABLES},
    "lexicon": {"help": "Parquet table of theme, driver and stop keywords"},
    "model": {"help": "output folder of train, or a Parquet table of linear models"},
    "multiline": {"help": "let quoted fields hold line breaks", "action": "store_true"},
    "name": {"help": "one of: %(choices)s", "choices": REPORTS, "metavar": "NAME"},
    "output": {"help": "folder to publish to"},
    "payments": {"help": "Parquet table of raw payments"},
    "rank_by": {
        "help": "the score that picks the champion",
        "choices": ("roc_auc", "cv_roc_auc"),
    },
    "requests": {"help": "the scoring requests"},
    "reviews": {"help": "Parquet table of reviews"},
    "run_name": {"help": "name of this run; give it again to resume"},
    "scores": {
        "help": "Parquet table of test predictions, such as the holdout_scores of train"
    },
    "sentiment": {
        "help": "Parquet table of word weights or of a language model, or an .onnx file"
    },
    "source": {"help": "that command's output folder"},
    "strict": {"help": "fail if any file is rejected", "action": "store_true"},
    "table": {"help": "the modelling table, as headered CSV"},
    "threshold": {
        "help": "the probability from which a customer is high risk",
        "type": float,
    },
    "thresholds": {"help": "new thresholds, as ALIAS=PROBABILITY", "nargs": "+"},
}
COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def load_transactions(spark, *, deliveries, output, strict=False, multiline=False):
    """Load transaction CSV files into a typed table, rejecting invalid files entirely."""
    return ingest.load_transactions(
        read_raw_csv_records(spark, deliveries, multiline), output, strict
    )


@command
def quarantine_transactions(spark, *, payments, output):
    """Split a raw payment feed into valid rows and quarantined rows."""
    return ingest.quarantine_transactions(
        with_row_position(read_parquet(spark, payments)), output
    )


@command
def build_features(spark, *, deliveries, output, strict=False, multiline=False):
    """Validate transaction CSV files, write a profile per customer and audit the result."""
    return features.build_features(
        read_raw_csv_records(spark, deliveries, multiline), output, strict
    )


@command
def update_profiles(spark, *, payments, delivery, output):
    """Merge one delivery of payments into the stored profiles."""
    ProfileStore(spark, output).apply(delivery, read_parquet(spark, payments))


@command
def label_customers(
    spark, *, output, payments=None, feature_file=None, clusters=CLUSTERS
):
    """Build the modelling table, marking the least engaged RFM segment as high risk."""
    return features.label_customers(
        _profiles(spark, payments, feature_file), output, clusters=clusters
    )


@command
def sweep_clusters(spark, *, payments, output):
    """Compare RFM cluster counts from two to eight, and write the customer assignments for each."""
    return features.sweep_cluster_counts(read_parquet(spark, payments), output)


@command
def train(
    spark,
    *,
    table,
    output,
    grid="full",
    rank_by="roc_auc",
    threshold=RISK_THRESHOLD,
    forest_rows=MAX_ROWS,
):
    """Tune and compare the classifier families, and publish the best as the champion."""
    modelling_df = training.read_modelling_table(spark, table)
    candidates = with_forest_rows(GRIDS[grid], forest_rows)
    return training.train_and_select(
        modelling_df,
        output,
        candidates=candidates,
        rank_by=rank_by,
        threshold=threshold,
    )


@command
def set_thresholds(spark, *, model, thresholds, table, requests, output):
    """Copy the saved models with new thresholds, and evaluate and score with the copies."""
    thresholds_by_alias = {
        alias: float(value)
        for alias, _, value in (entry.rpartition("=") for entry in thresholds)
    }
    inputs = training.read_modelling_table(spark, table), read_parquet(spark, requests)
    return scoring.apply_thresholds(
        load_models(spark, model), thresholds_by_alias, *inputs, output
    )


@command
def compare_models(spark, *, scores, output):
    """Rank the model families from past training runs by their logged test predictions."""
    return training.compare_logged_models(
        usable_scores(read_parquet(spark, scores)), output
    )


@command
def export_requests(spark, *, table, output):
    """Export each customer in the modelling table as a JSON scoring request."""
    return scoring.export_requests(
        read_csv(spark, table, {CUSTOMER: "string", **PREDICTOR_TYPES}), output
    )


@command
def score_requests(
    spark, *, requests, model, output, alias=CHAMPION, input_format="parquet"
):
    """Validate JSON scoring requests and predict a risk probability and label for each."""
    risk_model = load_model(spark, model, alias)
    read_requests = read_request_lines if input_format == "jsonl" else read_parquet
    return scoring.score_requests(read_requests(spark, requests), risk_model, output)


@command
def score_customers(
    spark, *, model, output, payments=None, feature_file=None, alias=CHAMPION
):
    """Score every customer from raw payments or a feature file."""
    risk_model = load_model(spark, model, alias)
    return scoring.score_customers(
        _profiles(spark, payments, feature_file), risk_model, output
    )


@command
def run_risk(
    spark,
    *,
    payments,
    output,
    run_name,
    grid="full",
    threshold=RISK_THRESHOLD,
    forest_rows=MAX_ROWS,
):
    """Run or resume the risk pipeline: features, labels, training and scoring."""
    candidates = with_forest_rows(GRIDS[grid], forest_rows)
    return risk_chain.run_risk_jobs(
        read_parquet(spark, payments), output, run_name, candidates, threshold
    )


@command
def clean_reviews(spark, *, reviews, banks, output):
    """Validate and deduplicate raw reviews, keeping the latest version of each."""
    raw_df = read_parquet(spark, reviews, RAW_REVIEW_SCHEMA)
    return review_jobs.clean_reviews(raw_df, read_parquet(spark, banks), output)


@command
def analyse_reviews(spark, *, cleaned, sentiment, lexicon, output):
    """Classify cleaned reviews by sentiment and theme, and write the per-bank reports."""
    model = _load_sentiment_model(spark, sentiment)
    return review_jobs.analyse_reviews(
        read_parquet(spark, cleaned), model, read_parquet(spark, lexicon), output
    )


@command
def preview_merge(spark, *, cleaned, reviews, output):
    """Preview the row-level changes from merging cleaned reviews into a review table."""
    return review_store.preview_merge(
        read_parquet(spark, cleaned), read_parquet(spark, reviews), output
    )


@command
def load_reviews(spark, *, analysed, banks, lexicon, output, initial=None):
    """Atomically upsert banks and analysed reviews into the store."""
    tables = [read_parquet(spark, path) for path in (analysed, banks, lexicon)]
    return review_store.load_reviews(
        *tables, output, initial=_read_optional_table(spark, initial)
    )


@command
def review_insights(spark, *, reviews, banks, lexicon, output):
    """Compare the banks and write the source tables for the charts."""
    return review_jobs.publish_insights(
        *[read_parquet(spark, path) for path in (reviews, banks, lexicon)], output
    )


@command
def run_reviews(
    spark, *, reviews, banks, sentiment, lexicon, output, run_name, initial=None
):
    """Run or resume the review pipeline: cleaning, analysis, loading and insights."""
    return review_jobs.run_review_jobs(
        read_parquet(spark, reviews, RAW_REVIEW_SCHEMA),
        read_parquet(spark, banks),
        _load_sentiment_model(spark, sentiment),
        read_parquet(spark, lexicon),
        output,
        run_name,
        _read_optional_table(spark, initial),
    )


@command
def stream_transactions(spark, *, inbox, output, every=None):
    """Stream payments into a validated table, deduplicated by transaction id."""
    return TransactionIngest(spark, output).start(
        read_parquet_stream(spark, inbox, PAYMENT_SCHEMA), every
    )


@command
def stream_feed_quality(spark, *, inbox, output, every=None):
    """Run the loader's data quality checks on incoming payments, grouped by day."""
    return FeedQuality(spark, output).start(
        read_parquet_stream(spark, inbox, PAYMENT_SCHEMA), every
    )


@command
def stream_profiles(spark, *, inbox, output, every=None):
    """Update customer profiles as payments arrive."""
    return LiveProfiles(spark, output).start(
        read_parquet_stream(spark, inbox, PAYMENT_SCHEMA), every
    )


@command
def stream_risk(spark, *, inbox, model, output, alias=CHAMPION, every=None):
    """Rescore customers as their payments arrive."""
    risk_model = load_model(spark, model, alias)
    return LiveRisk(spark, output).start(
        read_parquet_stream(spark, inbox, PAYMENT_SCHEMA), risk_model, every
    )


@command
def stream_scoring(
    spark, *, inbox, model, output, alias=CHAMPION, input_format="parquet", every=None
):
    """Process each incoming scoring request exactly once."""
    risk_model = load_model(spark, model, alias)
    return LiveScoring(spark, output).start(
        _read_request_stream(spark, inbox, input_format), risk_model, every
    )


@command
def stream_monitor(
    spark, *, inbox, model, output, alias=CHAMPION, input_format="parquet", every=None
):
    """Monitor hourly scoring metrics: traffic, rejections and high-risk predictions."""
    risk_model = load_model(spark, model, alias)
    return ScoringMonitor(spark, output).start(
        _read_request_stream(spark, inbox, input_format), risk_model, every
    )


@command
def stream_reviews(spark, *, inbox, banks, output, initial=None, every=None):
    """Upsert reviews as they arrive; an old version never replaces a newer one."""
    raw_df = read_parquet_stream(spark, inbox, RAW_REVIEW_SCHEMA)
    return LiveReviews(spark, output).start(
        raw_df, read_parquet(spark, banks), _read_optional_table(spark, initial), every
    )


@command
def stream_sentiment(spark, *, inbox, banks, sentiment, output, every=None):
    """Update each bank's monthly sentiment as new and edited reviews arrive."""
    raw_df = read_parquet_stream(spark, inbox, RAW_REVIEW_SCHEMA)
    model = _load_sentiment_model(spark, sentiment)
    return LiveSentiment(spark, output).start(
        raw_df, read_parquet(spark, banks), model, every
    )


@command
def snapshot(spark, *, job, source, output=None):
    """Read the current table of an incremental or streaming job; show it, or publish it as plain Parquet."""
    return _show_or_publish(
        STREAMING_TABLES[job](spark, source).read(), "snapshot", output
    )


@command
def report(spark, *, name, data, output=None):
    """Run a built-in report; show its first rows, or publish the full result as Parquet."""
    return _show_or_publish(REPORTS[name](spark, data), name, output)


def _show_or_publish(
    df: DataFrame, name: str, output: str | None
) -> DataFrame | Version:
    if output is None:
        return df
    with VersionedOutput(df.sparkSession, output).publish() as version:
        version.write_table(name, df)
    return version


def _read_optional_table(spark: SparkSession, path: str | None) -> DataFrame | None:
    return read_parquet(spark, path) if path else None


def _load_sentiment_model(spark: SparkSession, path: str) -> SentimentModel:
    if path.endswith(".onnx"):
        return load_onnx_model(spark, path)
    model_df = read_parquet(spark, path)
    return (
        load_stored_model(model_df)
        if set(MODEL_COLUMNS) <= set(model_df.columns)
        else WordWeightModel(model_df)
    )


def _profiles(
    spark: SparkSession, payments: str | None, feature_file: str | None
) -> DataFrame:
    if bool(payments) == bool(feature_file):
        raise ValueError("Give either --payments or --feature-file.")
    if feature_file:
        return features.read_feature_file(spark, feature_file)
    return materialize(customer_profiles(read_parquet(spark, payments)))


def _read_request_stream(
    spark: SparkSession, inbox: str, input_format: str
) -> DataFrame:
    return (
        read_request_stream(spark, inbox)
        if input_format == "jsonl"
        else read_parquet_stream(spark, inbox, REQUEST_SCHEMA)
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ledgerlens", description="Customer risk scoring and app review analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for param in list(inspect.signature(function).parameters.values())[1:]:
            kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **kwargs, **OPTIONS[param.name]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On invalid input, exit with an error message instead of a stack trace."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgerlens").setLevel(logging.INFO)
    try:
        result = COMMANDS[options.pop("command")](build_session(), **options)
    except (FileNotFoundError, ValueError, review_store.LoadError) as error:
        raise SystemExit(f"ledgerlens: {error}") from error
    if isinstance(result, Version):
        print(f"Published {result.folder}")
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()
