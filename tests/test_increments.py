"""Check that incremental cost scales with batch size: history is not rewritten, shuffled or fully scanned."""

import re
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from ledgerlens.operators.joins import sum_per_key
from ledgerlens.operators.profiles import customer_profiles
from ledgerlens.plans.profile_store import DELIVERY_COLUMNS, ProfileStore
from ledgerlens.session import setting
from ledgerlens.sources import increments
from ledgerlens.sources.increments import IncrementalTable
from tests.builders import make_payment, make_payments_df, table
from tests.compare import assert_same

SCHEMA = "key string, total bigint"


def make_totals_table(spark, table_dir, **options) -> IncrementalTable:
    return IncrementalTable(
        spark,
        str(table_dir),
        SCHEMA,
        ["key"],
        partial(sum_per_key, keys=["key"]),
        **options,
    )


def count_rows_on_disk(directory: Path) -> int:
    return sum(
        pq.read_metadata(path).num_rows for path in directory.rglob("part-*.parquet")
    )


def count_scanned_and_shuffled_rows(spark, df) -> tuple[int, int]:
    """Run the query and return the number of rows scanned from files and the number shuffled."""
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    counts = {"Scan": 0, "Exchange": 0}
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node_match := re.match("Scan|Exchange", node.nodeName()):
            metric = (
                "numOutputRows" if node_match[0] == "Scan" else "shuffleRecordsWritten"
            )
            counts[node_match[0]] += node.metrics().apply(metric).value()
    return counts["Scan"], counts["Exchange"]


def test_increments_are_idempotent_across_compaction(spark, tmp_path):
    assert make_totals_table(spark, tmp_path).read().dtypes == [
        ("key", "string"),
        ("total", "bigint"),
    ]
    for batch_id in ("a", "b", "b", "c", "a", "d"):
        make_totals_table(spark, tmp_path, merge_from=3).add(
            batch_id, table(spark, SCHEMA, [(None, 1), (batch_id, 1)])
        )
    assert dict(make_totals_table(spark, tmp_path).read().collect()) == {
        None: 4,
        "a": 1,
        "b": 1,
        "c": 1,
        "d": 1,
    }
    assert make_totals_table(spark, tmp_path).unfolded().count() == 6


def test_small_batches_do_not_rewrite_or_shuffle_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(increments, "BUCKET_BYTES", 40_000)
    history_df = spark.range(40_000).selectExpr("md5(string(id)) AS key", "1L AS total")
    make_totals_table(spark, tmp_path).add("history", history_df)
    initial_row_count, (key, _) = count_rows_on_disk(tmp_path), history_df.first()
    for i in range(20):
        make_totals_table(spark, tmp_path).add(
            f"batch {i}", table(spark, SCHEMA, [(key, 1)])
        )

    assert count_rows_on_disk(tmp_path) - initial_row_count < 40
    totals_table = make_totals_table(spark, tmp_path)
    assert dict(totals_table.read().groupBy("total").count().collect()) == {
        1: 39_999,
        21: 1,
    }
    assert count_scanned_and_shuffled_rows(spark, totals_table.read())[1] < 10
    matched_df = totals_table.matching(table(spark, SCHEMA, [(key, 0)]))
    scanned, shuffled = count_scanned_and_shuffled_rows(spark, matched_df)
    assert (
        sum(row.total for row in matched_df.collect()) == 21
        and scanned < 4_000
        and shuffled == 0
    )


@pytest.mark.parametrize("broadcast_keys", [increments.BROADCAST_KEYS, 0])
def test_profiles_with_partitioned_history_match_full_recompute(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(increments, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(increments, "BROADCAST_KEYS", broadcast_keys)
    history_df = make_payments_df(spark, make_payment()).withColumn(
        "number", expr("explode(sequence(1, 3000))")
    )
    history_df = history_df.withColumn("customer_id", expr("md5(string(number))")).drop(
        "number"
    )
    late_df = make_payments_df(
        spark,
        make_payment(
            "t2", history_df.first().customer_id, amount=-3.0, product_id="new"
        ),
        make_payment("t3"),
    )
    ProfileStore(spark, str(tmp_path)).apply("history", history_df)
    initial_row_count = count_rows_on_disk(tmp_path)
    ProfileStore(spark, str(tmp_path)).apply("late", late_df)

    assert count_rows_on_disk(tmp_path) - initial_row_count < 20 and list(
        tmp_path.glob("tallies/*/rows/key_bucket=1")
    )
    profiles_df = ProfileStore(spark, str(tmp_path)).read()
    assert_same(
        profiles_df.drop(*DELIVERY_COLUMNS),
        customer_profiles(history_df.union(late_df)),
    )


def test_large_batches_are_not_rewritten_until_a_small_batch_arrives(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(increments, "BUCKET_BYTES", 80_000)
    batch_df = spark.range(10_000).selectExpr("md5(string(id)) AS key", "1L AS total")
    make_totals_table(spark, tmp_path).add("history", batch_df)
    initial_row_count, (key, _) = count_rows_on_disk(tmp_path), batch_df.first()
    for batch_id, df in {
        "second": batch_df,
        "third": batch_df,
        "empty": batch_df.limit(0),
        "many keys": batch_df.limit(200),
    }.items():
        make_totals_table(spark, tmp_path).add(batch_id, df)
    assert count_rows_on_disk(tmp_path) - initial_row_count == 20_200

    expected = dict(make_totals_table(spark, tmp_path).read().collect())
    make_totals_table(spark, tmp_path).add("one key", table(spark, SCHEMA, [(key, 5)]))
    totals_table = make_totals_table(spark, tmp_path)
    assert sum(expected.values()) == 30_200 and dict(
        totals_table.read().collect()
    ) == expected | {key: expected[key] + 5}
    scanned, shuffled = count_scanned_and_shuffled_rows(
        spark, totals_table.matching(table(spark, SCHEMA, [(key, 0)]))
    )
    assert scanned < 10_000 and shuffled == 0
