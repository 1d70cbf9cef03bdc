import csv
import io
import random

import pytest
from pyspark.sql.functions import col

from ledgerlens.operators import transactions
from ledgerlens.operators.deliveries import split_fields
from ledgerlens.plans.ingest import load_transactions, quarantine_transactions
from ledgerlens.sources.scratch import materialize
from ledgerlens.sources.tables import read_lines, with_row_position
from tests.builders import (
    CSV_HEADER,
    make_timestamp,
    make_payment,
    make_payments_df,
    table,
)
from tests.compare import index_by_key, collect_records


def test_flags_at_boundary_values(spark):
    payments_df = make_payments_df(
        spark,
        make_payment("night", time="2025-03-02T05:59:59Z", amount=-1.0),
        make_payment("morning", time="2025-03-03T06:00:00Z", amount=0.0),
        make_payment(
            "friday in UTC", time="2025-03-01T01:00:00+03:00", amount=float("-inf")
        ),
        make_payment("untimed", time="soon", amount=None),
    )
    flags_df = transactions.with_flags(payments_df).select(
        "transaction_id", "is_weekend", "is_night", "is_debit"
    )
    assert {
        transaction_id: tuple(flags) for transaction_id, *flags in flags_df.collect()
    } == {
        "night": (1, 1, 1),
        "morning": (0, 0, 0),
        "friday in UTC": (0, 0, 0),
        "untimed": (None, None, 0),
    }


def test_missing_columns_error_lists_columns_in_order(spark):
    with pytest.raises(ValueError, match="columns: amount, provider_id$"):
        transactions.with_transaction_time(
            make_payments_df(spark, make_payment()).drop(
                "provider_id", "amount", "memo"
            )
        )


def test_strict_checks_raise_with_violation_counts(spark):
    payments_df = make_payments_df(
        spark,
        *[make_payment("a", time=None)] * 3,
        make_payment(None),
        make_payment(None, time=""),
    )
    with pytest.raises(ValueError, match="^4 "):
        transactions.invalid_times_by_provider(payments_df, strict=True)
    with pytest.raises(ValueError, match="^3 "):
        transactions.find_duplicate_ids(payments_df, strict=True)


def test_split_fields_parses_csv_writer_output(spark):
    rng = random.Random(1)
    cases = [['say ""' * 20_000, "after a very long field"]]
    cases += [
        ["".join(rng.choices('a,"\\ é', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(300)
    ]
    lines = []
    for fields in cases:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(fields)
        lines.append((buffer.getvalue().removesuffix("\r\n"),))
    parsed_df = table(spark, "line string", lines).select(split_fields(col("line")))
    assert [row[0] for row in parsed_df.collect()] == cases


def test_directory_load_validates_each_file_independently(spark, tmp_path):
    record = "t1,c,p,a,b,c,1,1,2025-01-01,2"
    input_files = {
        "reordered.csv": f"Terminal,{','.join(CSV_HEADER.split(',')[::-1])}\nT9,{','.join(record.split(',')[::-1])}\n",
        "miscased.csv": f"{CSV_HEADER.replace('Value', 'value').replace('Amount', 'Sum')}\n{record}\n{record}\n",
        "untimed.csv": f"{CSV_HEADER}\n{record}\nt1,c\n",
        "repeated.csv": f"{CSV_HEADER}\r\n{record}\r\n{record}\r\n",
    }
    (tmp_path / "in").mkdir()
    for name, content in input_files.items():
        (tmp_path / "in" / name).write_bytes(content.encode())

    version = load_transactions(read_lines(spark, f"{tmp_path}/in"), f"{tmp_path}/out")

    (loaded_row,) = version.read_table("transactions").collect()
    assert (
        loaded_row.line_no,
        loaded_row.transaction_id,
        loaded_row.pricing_strategy,
    ) == (2, "t1", 2)
    assert loaded_row.extra_columns == {"Terminal": "T9"}
    rejected_files = collect_records(version.read_csv("rejected_files"))
    assert {
        row["file_name"].rsplit("/")[-1]: (row["outcome"], row["missing_columns"])
        for row in rejected_files
    } == {
        "miscased.csv": ("missing_columns", "Amount,Value"),
        "untimed.csv": ("invalid_times", ""),
        "repeated.csv": ("duplicate_ids", ""),
    }


def test_accepted_transactions_pass_strict_checks_after_quarantine(spark, tmp_path):
    payments_df = make_payments_df(
        spark,
        make_payment("a", received_at=make_timestamp(2), memo="later"),
        *[make_payment("a", memo="first")] * 50,
        make_payment("b", amount=1.0),
        make_payment("b", amount=2.0),
        make_payment("a", time="never"),
    )
    version = quarantine_transactions(
        with_row_position(materialize(payments_df.repartition(4))), str(tmp_path)
    )

    accepted_df = version.read_table("transactions")
    transactions.require_valid_times(accepted_df)
    transactions.require_unique_ids(accepted_df)
    assert index_by_key(accepted_df, "transaction_id")["a"]["memo"] == "first"
    quarantine_df = version.read_table("quarantine")
    assert dict(quarantine_df.groupBy("outcome").count().collect()) == {
        "repeat": 50,
        "conflict": 2,
        "invalid_time": 1,
    }
    assert (
        quarantine_df.filter("outcome = 'invalid_time'").first().transaction_start_time
        == "never"
    )
