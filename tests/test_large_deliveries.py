"""Check write and shuffle costs when an incoming batch is about as large as the existing history."""

from datetime import date, timedelta

import pytest

from ledgerlens.operators.profiles import (
    customer_profiles,
    payment_totals,
    profiles_from,
    value_counts,
)
from ledgerlens.operators.transactions import valid_payments
from ledgerlens.plans.profile_store import DELIVERY_COLUMNS, ProfileStore
from ledgerlens.session import setting
from ledgerlens.sources import increments
from ledgerlens.streaming.payments import LiveRisk, TransactionIngest
from tests.builders import make_timestamp, make_payment, make_payments_df
from tests.compare import assert_same
from tests.test_increments import (
    count_rows_on_disk,
    count_scanned_and_shuffled_rows,
    make_totals_table,
)


def count_shuffled_rows_with_column(spark, df, column: str) -> int:
    """Run the query and count the rows written by shuffles whose schema includes the given column."""
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    count = 0
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            count += node.metrics().apply("shuffleRecordsWritten").value()
    return count


def test_profiles_from_unmerged_counts_match_full_recompute(spark):
    days = [str(date(1970, 1, 1) + timedelta(offset)) for offset in range(-70, 70)]
    null_fields = dict.fromkeys(
        (
            "product_id",
            "product_category",
            "channel_id",
            "provider_id",
            "pricing_strategy",
        )
    )
    first_df = make_payments_df(
        spark,
        *[make_payment(time=day, product_id=day[-1]) for day in days[:90]],
        make_payment("t", "b", **null_fields),
    )
    second_df = make_payments_df(
        spark,
        *[
            make_payment(time=day, channel_id="web", pricing_strategy=10)
            for day in days[50:]
        ],
    )
    partial_counts_df = value_counts(valid_payments(first_df)).union(
        value_counts(valid_payments(second_df))
    )
    profiles_df = profiles_from(
        payment_totals(valid_payments(first_df.union(second_df))),
        partial_counts_df,
        merged=False,
    )
    assert_same(profiles_df, customer_profiles(first_df.union(second_df)))


def test_two_bucket_increment_is_written_with_full_parallelism(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(increments, "BUCKET_BYTES", 450_000)
    history_df = spark.range(40_000).selectExpr("md5(string(id)) AS key", "1L AS total")
    make_totals_table(spark, tmp_path).add("history", history_df)
    part_files = list(tmp_path.glob("*/rows/key_bucket=*/part-*"))
    assert (
        len({path.parent for path in part_files}) == 2
        and len(part_files) >= spark.sparkContext.defaultParallelism
    )
    assert_same(
        make_totals_table(spark, tmp_path).matching(history_df.filter("key < '01'")),
        history_df.filter("key < '01'"),
    )


def test_inexact_matching_avoids_shuffle_when_keys_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch, large_tables
):
    monkeypatch.setattr(increments, "BROADCAST_KEYS", 10)
    history_df = spark.range(1_000).selectExpr("string(id) AS key", "id AS total")
    make_totals_table(spark, tmp_path).add("history", history_df)
    large_match_df, small_match_df = (
        make_totals_table(spark, tmp_path).matching(
            history_df.filter(f"total < {key_count}"), exact=False
        )
        for key_count in (500, 5)
    )
    assert count_scanned_and_shuffled_rows(spark, large_match_df) == (1_000, 0)
    assert (
        large_match_df.filter("total < 500").count() == 500
        and small_match_df.count() == 5
    )


@pytest.mark.parametrize("broadcast_keys", [increments.BROADCAST_KEYS, 0])
def test_ingest_writes_rows_once_and_shuffles_only_duplicate_ids(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(increments, "BUCKET_BYTES", 2_000)
    monkeypatch.setattr(increments, "BROADCAST_KEYS", broadcast_keys)
    job = TransactionIngest(spark, str(tmp_path))
    for batch_id in range(3):
        duplicates = [
            make_payment("again", amount=float(hour), received_at=make_timestamp(hour))
            for hour in (9 - batch_id, 9)
        ]
        job.apply(
            str(batch_id),
            make_payments_df(
                spark,
                *[make_payment(f"{batch_id}-{i}") for i in range(300)],
                *duplicates,
            ),
        )
    assert count_rows_on_disk(tmp_path) == 903
    transactions_df = job.read()
    assert (
        count_shuffled_rows_with_column(spark, transactions_df, "transaction_id") <= 3
    ) == bool(broadcast_keys)
    assert dict(transactions_df.groupBy("amount").count().collect()) == {
        10.0: 900,
        7.0: 1,
    }


def test_large_batch_writes_each_profile_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(increments, "BUCKET_BYTES", 2_000)
    batch_df = make_payments_df(
        spark, *[make_payment("t", f"c{i}") for i in range(300)]
    )
    store = ProfileStore(spark, str(tmp_path))
    store.apply("first", batch_df)
    assert count_rows_on_disk(tmp_path / "profiles") == 300
    assert_same(store.read().drop(*DELIVERY_COLUMNS), customer_profiles(batch_df))


def test_large_batch_writes_each_score_once(spark, tmp_path, monkeypatch, champion):
    monkeypatch.setattr(increments, "BUCKET_BYTES", 1_000)
    job = LiveRisk(spark, str(tmp_path))
    job.apply(
        "first",
        make_payments_df(spark, *[make_payment("t", f"c{i}") for i in range(300)]),
        champion,
    )
    assert count_rows_on_disk(tmp_path / "scores") == job.read().count() == 300
