from datetime import date, datetime

from pyspark.sql.functions import col, sha1, struct

from ledgerlens.functions.columns import with_column_evaluated_once
from ledgerlens.functions.numbers import parse_number, parse_integer
from ledgerlens.functions.text import bigrams, words
from ledgerlens.functions.times import parse_time, utc_date, utc_hour, utc_month
from tests.builders import table
from tests.compare import collect_records


def evaluate_column(spark, texts, column) -> dict:
    df = table(spark, "text string", [(text,) for text in texts]).withColumn(
        "result", column
    )
    return {row["text"]: row["result"] for row in collect_records(df)}


def test_parse_time_normalizes_to_utc(spark):
    expected = {
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2024-02-29T23:59:59.000001Z": datetime(2024, 2, 29, 23, 59, 59, 1),
        "2019-01-01T01:00:00+03:00": datetime(2018, 12, 31, 22),
        "2025-01-01T00:00:00.5-03:30": datetime(2025, 1, 1, 3, 30, 0, 500_000),
    }
    assert evaluate_column(spark, expected, parse_time("text")) == expected


def test_parse_time_returns_null_for_unsupported_or_invalid_timestamps(spark):
    invalid = [
        None,
        "",
        "now",
        "2025",
        "2025-1-1",
        "0000-01-01",
        "2025-02-30",
        " 2025-01-01",
        "2025-01-01\n",
        "2025-01-01Z",
        "2025-01-01T10:00",
        "2025-01-01T24:00:00",
        "2025-01-01T10:00:60",
        "2025-01-01T10:00:00.1234567",
        "2025-01-01T10:00:00+0300",
        "2025-01-01T10:00:00+03:60",
    ]
    assert evaluate_column(spark, invalid, parse_time("text")) == dict.fromkeys(invalid)


def test_calendar_fields_use_utc_before_and_after_epoch(spark):
    timestamp = parse_time("text")
    extractors = {"day": utc_date, "month": utc_month, "hour": utc_hour}
    fields = struct(
        *[extract(timestamp).alias(name) for name, extract in extractors.items()]
    )
    assert evaluate_column(
        spark, ["2025-03-01T00:10:00Z", "1969-12-31T23:59:59.9Z"], fields
    ) == {
        "2025-03-01T00:10:00Z": {
            "day": date(2025, 3, 1),
            "month": date(2025, 3, 1),
            "hour": 0,
        },
        "1969-12-31T23:59:59.9Z": {
            "day": date(1969, 12, 31),
            "month": date(1969, 12, 1),
            "hour": 23,
        },
    }


def test_parse_number_accepts_only_finite_decimals(spark):
    expected = {
        "-1.5e2": -150.0,
        " .5 ": 0.5,
        **dict.fromkeys(["5f", "0x1p3", "1e999", "inf", "1,5", "", None]),
    }
    assert evaluate_column(spark, expected, parse_number(col("text"))) == expected


def test_parse_integer_accepts_zero_fractional_part(spark):
    expected = {
        "2": 2,
        "2.0": 2,
        "1e1": 10,
        "2.5": None,
        "3000000000": None,
        "two": None,
    }
    assert evaluate_column(spark, expected, parse_integer(col("text"))) == expected


def test_words_returns_lowercase_alphanumeric_tokens(spark):
    expected = {
        "Can't LOG-in": ["can", "t", "log", "in"],
        "ÉTÉ😡v2_ሉሚ\n": ["été", "v2", "ሉሚ"],
        "?!": [],
        None: [],
    }
    assert evaluate_column(spark, expected, words("text")) == expected


def test_bigrams(spark):
    df = table(spark, "items array<string>", [([],), (["a"],), (["a", "b", "c"],)])
    assert [row[0] for row in df.select(bigrams("items")).collect()] == [
        [],
        [],
        ["a b", "b c"],
    ]


def test_column_evaluated_once_is_not_inlined_into_filter(spark, capsys):
    with_column_evaluated_once(
        spark.range(3), "digest", sha1(col("id").cast("string"))
    ).filter("digest > 'a'").explain()
    assert capsys.readouterr().out.count("sha1(") == 1
