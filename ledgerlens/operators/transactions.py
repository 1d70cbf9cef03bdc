"""Type casting and validation for a raw transaction feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when

from ledgerlens.functions.columns import to_aliased_columns, with_column_evaluated_once
from ledgerlens.functions.numbers import finite_or_null
from ledgerlens.functions.times import parse_time, utc_date, utc_hour
from ledgerlens.operators.joins import join_table
from ledgerlens.schema import TRANSACTION_COLUMNS, require_columns
from ledgerlens.sources.scratch import materialize
from ledgerlens.sources.tables import ROW_POSITION

RAW_TIME = "transaction_start_time"
TIME = "transaction_time"
_REQUIRED_COLUMN_CHECKS = {
    "invalid_time": TIME,
    "missing_id": "transaction_id",
    "missing_customer": "customer_id",
}
_ARRIVAL_ORDER = f"struct(received_at, {ROW_POSITION})"


def with_transaction_time(payments: DataFrame) -> DataFrame:
    """Add ``transaction_time``: the start time parsed as a timestamp, or null if it is invalid."""
    require_columns(payments, TRANSACTION_COLUMNS, "transaction")
    if dict(payments.dtypes)[RAW_TIME] == "timestamp":
        return payments.withColumn(TIME, col(RAW_TIME))
    string_time_df = payments.withColumn(RAW_TIME, col(RAW_TIME).cast("string"))
    return with_column_evaluated_once(string_time_df, TIME, parse_time(RAW_TIME))


def first_failed_check(*checks: str) -> Column:
    """Return the name of the first check a row fails, or null. Expects ``with_transaction_time`` output."""
    return coalesce(
        *[when(col(_REQUIRED_COLUMN_CHECKS[check]).isNull(), check) for check in checks]
    )


def as_typed(parsed_payments: DataFrame) -> DataFrame:
    """Convert ``with_transaction_time`` output for storage: time as a timestamp, non-finite numbers as null."""
    return parsed_payments.withColumns(_typed_columns()).drop(TIME)


def with_flags(payments: DataFrame) -> DataFrame:
    """Add each payment's UTC time, date and hour and its weekend, night and debit flags."""
    return (
        with_transaction_time(payments)
        .withColumns(
            {
                **_typed_columns(),
                "transaction_date": utc_date(TIME),
                "transaction_hour": utc_hour(TIME),
            }
        )
        .selectExpr(
            "*",
            "int(weekday(transaction_date) >= 5) AS is_weekend",
            "int(transaction_hour <= 5) AS is_night",
            "abs(amount) AS absolute_amount",
            "if(amount < 0, 1, 0) AS is_debit",
        )
    )


def valid_payments(payments: DataFrame) -> DataFrame:
    """Return payments that have a customer id and a valid timestamp, with flag columns added."""
    return with_flags(payments).filter(
        f"customer_id IS NOT NULL AND {TIME} IS NOT NULL"
    )


def invalid_payments(payments: DataFrame) -> DataFrame:
    """Return the raw payments that lack a customer id or a valid timestamp, with a ``reason`` column."""
    reason = first_failed_check("invalid_time", "missing_customer")
    return (
        with_transaction_time(payments)
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .drop(TIME)
    )


def invalid_times_by_provider(payments: DataFrame, strict: bool = False) -> DataFrame:
    """Count missing and unparsable timestamps per provider. With ``strict``, raise if there are any."""
    if strict:
        require_valid_times(payments)
    aggregations = {
        "row_count": "count(*)",
        "missing_times": f"count(*) - count({RAW_TIME})",
        "unparsable_times": f"count({RAW_TIME}) - count({TIME})",
        "invalid_share": f"(count(*) - count({TIME})) / count(*)",
        "first_time": f"min({TIME})",
        "last_time": f"max({TIME})",
    }
    return (
        with_transaction_time(payments)
        .fillna({"provider_id": "missing"})
        .groupBy("provider_id")
        .agg(*to_aliased_columns(aggregations))
    )


def find_duplicate_ids(payments: DataFrame, strict: bool = False) -> DataFrame:
    """Return duplicate transaction ids, treating nulls as equal. With ``strict``, raise if there are any."""
    if strict:
        require_unique_ids(payments)
    aggregations = {
        "row_count": "count(*)",
        "surplus_rows": "count(*) - 1",
        "first_received": "min(received_at)",
        "last_received": "max(received_at)",
    }
    duplicate_ids = (
        payments.groupBy("transaction_id")
        .agg(*to_aliased_columns(aggregations))
        .filter("row_count > 1")
    )
    return duplicate_ids.fillna({"transaction_id": "__missing__"})


def require_valid_times(payments: DataFrame) -> None:
    """Raise ``ValueError`` with the invalid row count if any timestamp is missing or unparsable."""
    invalid_count = with_transaction_time(payments).filter(col(TIME).isNull()).count()
    if invalid_count:
        raise ValueError(f"{invalid_count} transactions have no valid time.")


def require_unique_ids(payments: DataFrame) -> None:
    """Raise ``ValueError`` on duplicate transaction ids, reporting the number of extra rows."""
    duplicate_count = (
        payments.groupBy("transaction_id")
        .count()
        .agg(F.sum(col("count") - 1))
        .first()[0]
    )
    if duplicate_count:
        raise ValueError(f"{duplicate_count} transactions repeat an id.")


def with_outcome(payments: DataFrame) -> DataFrame:
    """Add ``transaction_time`` and ``outcome``, which is either ``accepted`` or the rejection reason.

    Rows that share an id are all marked ``conflict`` if their values differ; otherwise the first to arrive
    is accepted and the rest are marked ``repeat``. ``row_position`` must distinguish exact duplicates.
    """
    df = with_transaction_time(payments).withColumn(
        "_fault", first_failed_check(*_REQUIRED_COLUMN_CHECKS)
    )
    df = df.selectExpr("*", "if(_fault IS NULL, transaction_id, NULL) AS _id")
    joined = join_table(
        df,
        _summarise_duplicate_ids(payments),
        ["_id"],
        "left",
        key_rows="_rows",
        spread_by=[ROW_POSITION],
    )
    outcome = f"""CASE WHEN _fault IS NOT NULL THEN _fault
        WHEN _conflict THEN 'conflict'
        WHEN _first != {_ARRIVAL_ORDER} THEN 'repeat'
        ELSE 'accepted' END"""
    return joined.select(
        *payments.drop(ROW_POSITION).columns, TIME, expr(outcome).alias("outcome")
    )


def _summarise_duplicate_ids(payments: DataFrame) -> DataFrame:
    """For each duplicate id, report whether its valid rows conflict and which one arrived first.

    Duplicates are detected from the id column alone, so only rows with a duplicate id are parsed and compared.
    """
    id_counts = (
        payments.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(count("*").alias("_rows"))
    )
    duplicate_ids = materialize(id_counts.filter("_rows > 1"))
    duplicate_rows = join_table(
        payments,
        duplicate_ids,
        ["transaction_id"],
        key_rows="_rows",
        spread_by=[ROW_POSITION],
    )
    row_struct = f"struct({', '.join(TRANSACTION_COLUMNS)})"
    aggregations = {
        "_rows": "count(*)",
        "_conflict": f"min({row_struct}) != max({row_struct})",
        "_first": f"min({_ARRIVAL_ORDER})",
    }
    return materialize(
        valid_payments(duplicate_rows)
        .groupBy(col("transaction_id").alias("_id"))
        .agg(*to_aliased_columns(aggregations))
    )


def _typed_columns() -> dict[str, Column]:
    return {
        RAW_TIME: col(TIME),
        "amount": finite_or_null("amount"),
        "transaction_value": finite_or_null("transaction_value"),
    }
