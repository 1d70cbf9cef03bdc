"""Streaming job tests, including checkpoint recovery and idempotent batch replay.

The ``stream`` fixture first runs a job on an empty input directory and checks that the output is readable and empty
(apart from any seed rows). It then stops the job after each input batch and forces it to replay the last micro-batch
on restart. No batch may leak a scratch table.
"""

from datetime import date, timedelta
from pathlib import Path

import pytest

from ledgerlens.ml.models import load_model
from ledgerlens.ml.scoring import (
    DECISION_COLUMNS,
    answer_requests,
    to_log_records,
    with_decision,
)
from ledgerlens.ml.sentiment import WordWeightModel
from ledgerlens.operators.profiles import customer_profiles
from ledgerlens.schema import REQUEST_SCHEMA
from ledgerlens.sources.tables import read_table, get_table_path
from ledgerlens.streaming.payments import (
    FeedQuality,
    LiveProfiles,
    LiveRisk,
    TransactionIngest,
)
from ledgerlens.streaming.requests import LiveScoring, ScoringMonitor
from ledgerlens.streaming.reviews import LiveReviews, LiveSentiment
from ledgerlens.streaming.runner import read_parquet_stream, read_request_stream
from tests.builders import (
    make_timestamp,
    banks,
    make_payment,
    make_payments_df,
    request_body,
    make_review,
    reviews,
    table,
)
from tests.compare import assert_same, index_by_key


@pytest.fixture
def stream(spark, tmp_path):
    def run(job_class, batches, *job_args, initial_rows=0):
        """Run the job on each of ``batches`` in turn and return a new job instance for reading the output."""
        output_dir = tmp_path / "output"
        (tmp_path / "inbox").mkdir()
        empty_stream_df = read_parquet_stream(
            spark, f"{tmp_path}/inbox", batches[0].schema
        )
        job_class(spark, str(output_dir)).start(
            empty_stream_df, *job_args
        ).awaitTermination()
        initial_df = job_class(spark, str(output_dir)).read()
        initial_scratch_paths = set(
            Path(spark.conf.get("spark.checkpoint.dir")).iterdir()
        )
        for batch_id, batch_df in enumerate(batches):
            if batch_id:
                # Simulate a crash after the previous batch was written but before it reached the commit log.
                for commit_file in (output_dir / "progress" / "commits").glob(
                    f"*{batch_id - 1}*"
                ):
                    commit_file.unlink()
            batch_df.write.parquet(f"{tmp_path}/inbox/{batch_id}")
            stream_df = read_parquet_stream(spark, f"{tmp_path}/inbox", batch_df.schema)
            job_class(spark, str(output_dir)).start(
                stream_df, *job_args
            ).awaitTermination()
        assert (
            initial_df.count() == initial_rows
            and initial_df.dtypes == job_class(spark, str(output_dir)).read().dtypes
        )
        assert (
            set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())
            == initial_scratch_paths
        )
        return job_class(spark, str(output_dir))

    return run


def split_by_key_hash(df, key: str):
    return [df.filter(f"pmod(xxhash64({key}), 2) = {bucket}") for bucket in (0, 1)]


def test_ingest_deduplicates_by_earliest_arrival_across_batches(spark, stream):
    first_batch = make_payments_df(
        spark,
        make_payment("tie", amount=5.0),
        make_payment("late", received_at=make_timestamp(9)),
        make_payment(None),
    )
    second_batch = make_payments_df(
        spark,
        make_payment("tie", amount=float("nan")),
        make_payment("tie", amount=1.0, received_at=make_timestamp(24 * 90)),
        make_payment("late", None, amount=2.0),
        make_payment("bad", time="25:00"),
    )
    job = stream(TransactionIngest, [first_batch, second_batch])
    assert dict(job.read().select("transaction_id", "amount").collect()) == {
        "tie": None,
        "late": 2.0,
    }
    assert sorted(row.reason for row in job.quarantined().collect()) == [
        "invalid_time",
        "missing_id",
    ]


def test_quality_monitor_counts_duplicate_ids_per_day_across_batches(spark, stream):
    just_past_cutoff = make_timestamp(1) + timedelta(microseconds=1)
    first_batch = make_payments_df(
        spark,
        make_payment("a"),
        make_payment(None, None, received_at=make_timestamp(1)),
    )
    next_day_payment = make_payment("a", received_at=make_timestamp(24))
    second_batch = make_payments_df(
        spark,
        make_payment("a", time=None),
        make_payment(None, received_at=just_past_cutoff),
        next_day_payment,
    )
    daily_metrics = (
        stream(FeedQuality, [first_batch, second_batch])
        .read()
        .orderBy("received_date")
        .collect()
    )
    assert daily_metrics == [
        (date(2025, 3, 1), 4, 1, 1, 2, 1, False),
        (date(2025, 3, 2), 1, 0, 0, 0, 1, True),
    ]


def test_streaming_profiles_match_batch(spark, odd_dir, stream):
    payments_df = read_table(spark, odd_dir, "payments")
    assert_same(
        stream(LiveProfiles, split_by_key_hash(payments_df, "received_at")).read(),
        customer_profiles(payments_df),
    )


def test_streaming_risk_scores_match_batch(spark, odd_dir, champion, stream):
    payments_df = read_table(spark, odd_dir, "payments")
    expected_df = with_decision(customer_profiles(payments_df), champion).select(
        "customer_id", *DECISION_COLUMNS
    )
    assert_same(
        stream(LiveRisk, split_by_key_hash(payments_df, "received_at"), champion)
        .read()
        .drop("last_received"),
        expected_df,
    )


def test_requests_are_processed_exactly_once(spark, odd_dir, champion, stream):
    requests_df = read_table(spark, odd_dir, "score_requests")
    responses_df = stream(
        LiveScoring, split_by_key_hash(requests_df, "request_id"), champion
    ).read()
    assert_same(responses_df, to_log_records(answer_requests(requests_df, champion)))


@pytest.mark.parametrize("job", [LiveScoring, ScoringMonitor])
def test_scoring_streams_match_batch_with_weight_of_evidence_join(
    spark, small_dir, large_tables, stream, job
):
    requests_df = read_table(spark, small_dir, "score_requests")
    model = load_model(spark, get_table_path(small_dir, "saved_models"))
    actual_df = stream(job, [requests_df], model).read()
    responses_df = answer_requests(requests_df, model)
    if job is LiveScoring:
        assert_same(actual_df, to_log_records(responses_df))
    else:
        assert actual_df.groupBy().sum("requests", "high_risk").first() == (
            responses_df.selectExpr("count(*)", "sum(is_high_risk)").first()
        )


def test_json_lines_are_scored_incrementally(spark, champion, tmp_path):
    (tmp_path / "inbox").mkdir()
    # The malformed lines are synthetic test data.
    lines_per_file = [
        [request_body(), '{"cut'],
        ["", request_body(debit_ratio=2), request_body(customer_id="c2")],
    ]
    for file_index, lines in enumerate(lines_per_file):
        (tmp_path / "inbox" / f"{file_index}.jsonl").write_text("\n".join(lines) + "\n")
        stream_df = read_request_stream(spark, f"{tmp_path}/inbox")
        LiveScoring(spark, f"{tmp_path}/output").start(
            stream_df, champion
        ).awaitTermination()
    requests_df = table(
        spark,
        "request_body string",
        [(line,) for lines in lines_per_file for line in lines],
    )
    actual_df = (
        LiveScoring(spark, f"{tmp_path}/output").read().drop("file_name", "received_at")
    )
    assert_same(actual_df, to_log_records(answer_requests(requests_df, champion)))


def test_scoring_monitor_counts_late_request_in_its_event_time_hour(
    spark, champion, stream
):
    first_batch = table(
        spark,
        REQUEST_SCHEMA,
        [(1, make_timestamp(0.1), request_body()), (2, make_timestamp(100), "broken")],
    )
    second_batch = table(
        spark,
        REQUEST_SCHEMA,
        [(3, make_timestamp(0.9), request_body()), (4, make_timestamp(0.5), None)],
    )
    response = answer_requests(first_batch, champion).first()
    hourly_metrics = index_by_key(
        stream(ScoringMonitor, [first_batch, second_batch], champion).read(),
        "hour_start",
    )
    assert {hour: tuple(row.values())[1:] for hour, row in hourly_metrics.items()} == {
        make_timestamp(0).replace(tzinfo=None): (
            3,
            1,
            2 * response.is_high_risk,
            response.probability,
        ),
        make_timestamp(100).replace(tzinfo=None): (1, 1, 0, None),
    }


def test_review_upsert_ignores_stale_versions(spark, stream):
    existing_df = reviews(
        spark, make_review("same age", "stored", 5), make_review("edited", "stored", 5)
    ).selectExpr(
        "*",
        "1L AS bank_id",
        "date(review_time) AS review_date",
        "collected_at AS updated_at",
    )
    first_batch = reviews(
        spark,
        make_review("same age", "collected", 5),
        make_review("edited", "newest", 7),
        make_review("new", "first", 1),
    )
    second_batch = reviews(
        spark,
        make_review("edited", "older", 6),
        make_review("new", "second", 2),
        make_review("new", "", 3),
    )
    job = stream(
        LiveReviews,
        [first_batch, second_batch],
        banks(spark),
        existing_df,
        initial_rows=2,
    )
    text_by_id = dict(job.read().select("review_id", "review_text").collect())
    assert text_by_id == {"same age": "stored", "edited": "newest", "new": "second"}
    assert [row.reason for row in job.quarantined().collect()] == ["empty_text"]


def test_review_edit_retracts_previous_version_from_aggregates(spark, stream):
    model = WordWeightModel(
        table(spark, "word string, weight double", [("good", 2.3), ("bad", -40.0)])
    )
    first_batch = reviews(
        spark,
        make_review("moved", "good", review_time="2025-01-31"),
        make_review("calmed", "good"),
    )
    second_batch = reviews(
        spark,
        make_review("moved", "bad", 2, app_id="app.two"),
        make_review("calmed", "fine", 2),
    )
    third_batch = reviews(
        spark, make_review("moved", "good", 1), make_review("calmed", "fine", 2)
    )
    monthly_sentiment = (
        stream(
            LiveSentiment, [first_batch, second_batch, third_batch], banks(spark), model
        )
        .read()
        .orderBy("bank_id")
        .collect()
    )
    assert monthly_sentiment == [
        (1, date(2025, 2, 1), 1, 0, 1, 0, 0.0),
        (2, date(2025, 2, 1), 1, 0, 0, 1, -1.0),
    ]


def test_running_stream_processes_backlog_in_multiple_batches(spark, tmp_path):
    for file_index in range(3):
        make_payments_df(spark, make_payment(f"t{file_index % 2}")).coalesce(
            1
        ).write.parquet(f"{tmp_path}/inbox/{file_index}")
    job = FeedQuality(spark, f"{tmp_path}/output")
    query = job.start(
        read_parquet_stream(
            spark,
            f"{tmp_path}/inbox",
            make_payments_df(spark).schema,
            files_per_batch=1,
        ),
        "1 second",
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert query.lastProgress["batchId"] >= 2
    assert job.read().select("row_count", "surplus_ids").collect() == [(3, 1)]
