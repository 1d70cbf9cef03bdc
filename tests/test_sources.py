import csv
from datetime import date
from functools import partial
from types import SimpleNamespace

import pytest

from ledgerlens.ml.preprocessing import fill_most_frequent
from ledgerlens.plans.ingest import load_transactions
from ledgerlens.session import setting
from ledgerlens.sources import tables
from ledgerlens.sources.outputs import VersionedOutput, resolve
from ledgerlens.sources.scratch import materialize, get_scratch_root
from ledgerlens.sources.tables import (
    read_csv,
    read_raw_csv_records,
    read_lines,
    read_parquet,
)
from tests.builders import CSV_HEADER, make_timestamp, table
from tests.compare import assert_same, collect_records


def test_only_completed_runs_replace_published_output(spark, tmp_path):
    def publish(row_count: int, stop: bool = False):
        with VersionedOutput(spark, tmp_path / "new" / "folder").publish() as version:
            version.write_table("numbers", spark.range(row_count))
            if stop:
                raise KeyboardInterrupt

    def count_published_rows() -> int:
        return read_parquet(spark, f"{tmp_path}/new/folder/numbers").count()

    publish(1)
    with pytest.raises(KeyboardInterrupt):
        publish(2, stop=True)
    assert count_published_rows() == 1
    publish(3)
    assert count_published_rows() == 3
    with pytest.raises(FileNotFoundError, match="name one of its tables"):
        read_parquet(spark, f"{tmp_path}/new/folder", "id bigint")


def test_finds_version_by_exact_label_with_special_characters(spark, tmp_path):
    with VersionedOutput(spark, tmp_path).publish("2025-07/night run: 2"):
        pass
    assert VersionedOutput(spark, tmp_path).find("2025-07/night run: 2").number == 1
    assert VersionedOutput(spark, tmp_path).find("2025-07") is None


def test_missing_input_error_includes_path(spark, tmp_path):
    for read in (resolve, read_parquet, read_lines, partial(read_csv, types={})):
        with pytest.raises(FileNotFoundError, match="nowhere"):
            read(spark, f"{tmp_path}/nowhere")


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [
            None,
            "",
            " x ",
            "NA",
            'a,"b"\\',
            '"',
            '""',
            "#c",
            "l1\r\nl2\rl3\n",
            "\r",
            "ü😡",
        ],
    ],
)
def test_csv_round_trip_is_lossless(spark, tmp_path, texts):
    rows = [
        (text, 0.1 + 0.2, 2**62 + 1, make_timestamp(1e-6 / 3600), date(2024, 2, 29))
        for text in texts
    ]
    df = table(
        spark,
        "text string, number double, big bigint, instant timestamp, day date",
        rows,
    ).coalesce(1)
    with VersionedOutput(spark, tmp_path).publish() as version:
        assert_same(version.write_csv("rows", df), df, tolerance=0)
    assert_same(read_csv(spark, f"{tmp_path}/rows", dict(df.dtypes)), df, tolerance=0)


def test_read_csv_resolves_columns_by_name(spark, tmp_path):
    (tmp_path / "table.csv").write_bytes(
        b"extra,CustomerId,b,a\r\nx,c1,2.0,1.5\r\ny,c2,NA,oops\r\n"
    )
    df = read_csv(
        spark,
        f"{tmp_path}/table.csv",
        {"a": "double", "b": "int", "customer_id": "string"},
    )
    assert df.collect() == [(1.5, 2, "c1"), (None, None, "c2")]
    with pytest.raises(ValueError, match="columns: c, d$"):
        read_csv(spark, f"{tmp_path}/table.csv", {"d": "int", "a": "int", "c": "int"})


def test_external_csv_parses_na_tokens_and_non_decimal_numbers_as_null(spark, tmp_path):
    (tmp_path / "table.csv").write_text(
        'kind,size,is_high_risk\nNA,5f,1\n"N/A",1d,0\nnull,1e1,0\nna,NaN,1\n'
    )
    df = read_csv(spark, f"{tmp_path}/table.csv", {"kind": "string", "size": "double"})
    assert df.collect() == [(None, None), (None, None), (None, 10.0), ("na", None)]
    assert fill_most_frequent(df, df, ["kind"]).select("kind").distinct().collect() == [
        ("na",)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_line_breaks_are_preserved_across_splits_and_blocks(
    spark, tmp_path, monkeypatch, line_end
):
    memos = [
        "two\nlines",
        "plain",
        'a "b",\r\n\n\rc\\ \n',
        "t9,c,p,a,b,c,1,1,2025-01-01,2\n" * 9,
        '"\n"',
        "end\r",
    ]
    with open(tmp_path / "delivery.csv", "w", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow([*CSV_HEADER.split(","), "Memo"])
        writer.writerows(
            [index, "c", memo, *"abc11", "2025-01-01", 2, memo]
            for index, memo in enumerate(memos)
        )
    monkeypatch.setattr(tables, "QUOTE_BLOCK_LINES", 3)
    with setting(spark, "spark.sql.files.maxPartitionBytes", 100):
        raw_records = read_raw_csv_records(
            spark, f"{tmp_path}/delivery.csv", multiline=True
        )
    transactions = load_transactions(
        raw_records, f"{tmp_path}/loaded", strict=True
    ).read_table("transactions")
    assert transactions.orderBy("line_no").select("product_id", "memo").collect() == [
        (memo, memo) for memo in memos
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for filename, line_count in (("long.txt", 400), ("short.txt", 3)):
        (tmp_path / filename).write_text(
            "".join(
                f"{line_no}\n" if line_no % 7 else "\n"
                for line_no in range(1, line_count + 1)
            )
        )
    with setting(spark, "spark.sql.files.maxPartitionBytes", 200):
        lines = collect_records(read_lines(spark, str(tmp_path)))
    assert len(lines) == 403
    assert all(
        line["line_text"] == (str(line["line_no"]) if line["line_no"] % 7 else "")
        for line in lines
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
