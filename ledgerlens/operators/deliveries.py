"""Parsing and validation of delivered transaction CSV files. Each file is accepted or rejected as a whole.

Each file has its own header, but Spark's CSV reader applies one column order to a whole directory. These operators
therefore work on numbered lines (see ``sources.tables.read_lines``) and join each record to its file's header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    count,
    greatest,
    length,
    lit,
    min_by,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from ledgerlens.functions.columns import to_aliased_columns
from ledgerlens.functions.numbers import parse_number, parse_integer
from ledgerlens.functions.times import parse_time
from ledgerlens.operators.joins import join_table
from ledgerlens.schema import MISSING_TOKENS, TRANSACTION_HEADERS
from ledgerlens.sources.scratch import materialize

_KNOWN_HEADERS = {**TRANSACTION_HEADERS, "memo": "Memo"}
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Return a validation report with one row per ``file_name``.

    The report has ``record_count``, ``missing_columns``, ``invalid_times``, ``surplus_ids`` and ``outcome``.
    Required columns are checked first, then timestamps, then duplicate IDs; the first failure is the ``outcome``.
    """
    headers = materialize(_parse_headers(lines))
    return _build_validation_report(headers, _parse_records(lines, headers))


def validate_and_parse_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``validate_files`` report and the typed records of accepted files, parsing each line once.

    Columns other than the required ones and the memo are kept in the ``extra_columns`` map.
    """
    headers = materialize(_parse_headers(lines))
    records = materialize(_parse_records(lines, headers))
    report = materialize(_build_validation_report(headers, records))
    accepted_files = report.filter("outcome = 'accepted'").select(
        "file_name", "record_count"
    )
    valid_records = join_table(
        records,
        accepted_files,
        ["file_name"],
        key_rows="record_count",
        spread_by=["line_no"],
    )
    return report, valid_records.drop("record_count")


def _build_validation_report(headers: DataFrame, records: DataFrame) -> DataFrame:
    error_counts = (
        records.groupBy("file_name", "transaction_id")
        .agg(
            *to_aliased_columns(
                {"records": "count(*)", "timed": "count(transaction_start_time)"}
            )
        )
        .groupBy("file_name")
        .agg(
            *to_aliased_columns(
                {"untimed": "sum(records - timed)", "surplus": "sum(records - 1)"}
            )
        )
    )
    return headers.join(error_counts, "file_name", "left").selectExpr(
        "file_name",
        "record_count",
        "missing_columns",
        "if(missing_columns = '', coalesce(untimed, 0), NULL) AS invalid_times",
        "if(missing_columns = '', coalesce(surplus, 0), NULL) AS surplus_ids",
        """CASE WHEN missing_columns != '' THEN 'missing_columns'
            WHEN untimed > 0 THEN 'invalid_times'
            WHEN surplus > 0 THEN 'duplicate_ids'
            ELSE 'accepted' END AS outcome""",
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    non_empty_line_no = when(col("line_text") != "", col("line_no"))
    headers = lines.groupBy("file_name").agg(
        greatest(count(non_empty_line_no) - 1, lit(0)).alias("record_count"),
        F.min(non_empty_line_no).alias("header_line"),
        coalesce(min_by("line_text", non_empty_line_no), lit("")).alias("header"),
    )
    missing_columns = array_except(lit(sorted(TRANSACTION_HEADERS.values())), "header")
    return headers.withColumn("header", split_fields(col("header"))).withColumn(
        "missing_columns", array_join(missing_columns, ",")
    )


def _parse_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    known_headers_sql = ", ".join(f"'{header}'" for header in _KNOWN_HEADERS.values())
    missing_tokens_sql = ", ".join(f"'{token}'" for token in MISSING_TOKENS)

    def field_sql(index_sql: str) -> str:
        return f"if(get(fields, {index_sql}) IN ({missing_tokens_sql}), NULL, get(fields, {index_sql}))"

    layouts = headers.filter("missing_columns = ''").selectExpr(
        "file_name",
        "record_count",
        "header_line",
        f"transform(array({known_headers_sql}), name -> int(array_position(header, name)) - 1) AS places",
        f"""map_from_entries(transform(
            array_except(header, array({known_headers_sql})), name -> (name, int(array_position(header, name)) - 1)
        )) AS extra_places""",
    )
    raw_records = (
        join_table(
            lines,
            layouts,
            ["file_name"],
            key_rows="record_count",
            spread_by=["line_no"],
        )
        .filter("line_no > header_line AND line_text != ''")
        .withColumn("fields", split_fields(col("line_text")))
        .selectExpr(
            "file_name",
            "line_no",
            *[
                f"{field_sql(f'places[{index}]')} AS {name}"
                for index, name in enumerate(_KNOWN_HEADERS)
            ],
            f"transform_values(extra_places, (name, place) -> {field_sql('place')}) AS extra_columns",
        )
    )
    return raw_records.withColumns(
        {
            "amount": parse_number(col("amount")),
            "transaction_value": parse_number(col("transaction_value")),
            "transaction_start_time": parse_time("transaction_start_time"),
            "pricing_strategy": parse_integer(col("pricing_strategy")),
        }
    )
