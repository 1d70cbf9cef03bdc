import statistics
from datetime import date

import pytest

from ledgerlens.operators.profiles import customer_profiles, monthly_profiles
from ledgerlens.operators.rfm import rfm_metrics
from ledgerlens.plans import profile_store
from ledgerlens.plans.features import build_features
from ledgerlens.plans.profile_store import DELIVERY_COLUMNS, ProfileStore
from ledgerlens.sources.tables import read_table
from tests.builders import CSV_HEADER, make_payment, make_payments_df, table
from tests.compare import assert_same, index_by_key


def test_profile_metrics_for_two_customers(spark):
    payments_df = make_payments_df(
        spark,
        make_payment(
            "T1",
            "C1",
            channel_id="web",
            amount=100.0,
            transaction_value=100.0,
            time="2019-01-01T10:00:00Z",
        ),
        make_payment(
            "T2",
            "C1",
            channel_id="mobile",
            amount=-40.0,
            transaction_value=40.0,
            time="2019-01-02T02:00:00Z",
        ),
        make_payment(
            "T3",
            "C2",
            pricing_strategy=10,
            amount=200.0,
            transaction_value=200.0,
            time="2019-01-03T12:00:00Z",
        ),
        make_payment(
            "T4",
            "C2",
            pricing_strategy=2,
            amount=50.0,
            transaction_value=50.0,
            time="2019-01-05T14:00:00Z",
        ),
    )
    profiles = index_by_key(customer_profiles(payments_df, strict=True), "customer_id")
    expected = {
        "transaction_count": 2,
        "signed_total_amount": 60,
        "total_transaction_value": 140,
        "std_signed_amount": 98.994949,
        "debit_transaction_count": 1,
        "debit_ratio": 0.5,
        "unique_channels": 2,
        "average_transaction_hour": 6,
        "night_transaction_ratio": 0.5,
        "dominant_channel": "mobile",
        "active_span_days": 2 / 3,
    }
    assert {column: profiles["C1"][column] for column in expected} == pytest.approx(
        expected
    )
    assert (
        profiles["C2"]["dominant_pricing_strategy"],
        profiles["C2"]["weekend_transaction_ratio"],
    ) == (2, 0.5)
    assert all(
        value is not None for profile in profiles.values() for value in profile.values()
    )


def test_strict_mode_rejects_invalid_timestamp(spark):
    with pytest.raises(ValueError, match="^1 "):
        customer_profiles(
            make_payments_df(spark, make_payment(), make_payment(time="2025-13-01")),
            strict=True,
        )


def test_merged_stddev_is_numerically_stable_with_large_mean(spark, tmp_path):
    amounts = [1e9 + offset for offset in (0.25, 0.5, 1.0, 2.0)]
    rows = [
        make_payment(amount=amount, time=f"2025-0{1 + i // 2}-05")
        for i, amount in enumerate(amounts)
    ]
    store = ProfileStore(spark, str(tmp_path))
    store.apply("first", make_payments_df(spark, *rows[:1]))
    store.apply("second", make_payments_df(spark, *rows[1:]))
    merged_profile = store.read().first()
    cumulative_profile = index_by_key(
        monthly_profiles(make_payments_df(spark, *rows)), "month"
    )[date(2025, 2, 1)]
    assert merged_profile.std_signed_amount == pytest.approx(
        statistics.stdev(amounts), rel=1e-6
    )
    assert cumulative_profile["std_signed_amount"] == pytest.approx(
        statistics.stdev(amounts), rel=1e-6
    )


def test_out_of_order_batches_match_full_recompute(spark, odd_dir, tmp_path):
    payments_df = read_table(spark, odd_dir, "payments")
    for batch_id in (2, 0, 2, 1):
        batch_df = payments_df.filter(f"pmod(xxhash64(transaction_id), 3) = {batch_id}")
        ProfileStore(spark, str(tmp_path), merge_from=2).apply(
            f"part {batch_id}", batch_df
        )
    assert_same(
        ProfileStore(spark, str(tmp_path)).read().drop(*DELIVERY_COLUMNS),
        customer_profiles(payments_df),
    )


def test_retried_batch_applies_once_and_rewrites_only_affected_customers(
    spark, tmp_path, monkeypatch
):
    ProfileStore(spark, str(tmp_path)).apply(
        "first",
        make_payments_df(spark, make_payment("t1", "a"), make_payment("t2", "b")),
    )
    second_df = make_payments_df(spark, make_payment("t3", "a"))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(profile_store, "profiles_from", None)
        ProfileStore(spark, str(tmp_path)).apply("second", second_df)

    store = ProfileStore(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="second"):
        store.apply("third", second_df)
    store.apply("second", second_df)
    assert store.changed_by("second").select(
        "customer_id", "transaction_count"
    ).collect() == [("a", 2)]
    assert dict(store.read().select("customer_id", "deliveries").collect()) == {
        "a": 2,
        "b": 1,
    }


def test_feature_job_skips_duplicate_file_and_audits_output(spark, tmp_path):
    first_file_lines = [
        CSV_HEADER,
        "t1,a,p,x,y,z,5,5,2025-01-01,2",
        "t2,b,p,x,y,z,,5,2025-01-01,2",
    ]
    files = {
        "first": first_file_lines,
        "resent": first_file_lines,
        "same id": [CSV_HEADER, "t1,a,p,x,y,z,7,7,2025-01-01,2"],
    }
    lines = [
        (file_name, line_no, line)
        for file_name, content in files.items()
        for line_no, line in enumerate(content)
    ]
    version = build_features(
        table(spark, "file_name string, line_no bigint, line_text string", lines),
        str(tmp_path),
    )
    assert (
        index_by_key(version.read_csv("customer_features"), "customer_id")["a"][
            "signed_total_amount"
        ]
        == 12
    )
    assert version.read_json("audit.json") == {
        "transaction_rows": 3,
        "unique_customers": 2,
        "feature_rows": 2,
        "feature_count": 28,
        "duplicate_customer_ids": 0,
        "missing_values": 3,
        "coverage_passed": True,
    }


def test_rfm_excludes_payments_on_or_after_snapshot_date(spark):
    payments_df = make_payments_df(
        spark,
        make_payment(time="2025-01-10"),
        make_payment(None, time="2025-01-20"),
        make_payment(time="2025-02-01"),
    )
    assert rfm_metrics(payments_df, date(2025, 2, 1)).collect() == [
        ("c", date(2025, 2, 1), 12, 1, 20.0)
    ]
