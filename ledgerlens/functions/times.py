"""Timestamp parsing and UTC calendar fields, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    pmod,
    trunc,
    unix_seconds,
    when,
)

_ISO_TIME = r"^(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?\z"
_SECONDS_PER_DAY = 86_400
_SECONDS_PER_HOUR = 3_600


def parse_time(col_name: str) -> Column:
    """Parse the named string column as a timestamp; return null unless it is a valid ISO date or datetime.

    The time defaults to midnight and the offset defaults to UTC.
    """
    quoted_col = f"`{col_name}`"
    zoned_sql = f"""CASE
        WHEN length({quoted_col}) = 10 THEN concat({quoted_col}, 'T00:00:00Z')
        WHEN endswith({quoted_col}, 'Z') OR substr({quoted_col}, -6, 1) IN ('+', '-') THEN {quoted_col}
        ELSE concat({quoted_col}, 'Z') END"""
    return when(
        col(quoted_col).rlike(_ISO_TIME),
        expr(f"try_cast({zoned_sql} AS timestamp_ltz)"),
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(instant), "month")


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_seconds(instant), _SECONDS_PER_DAY) / _SECONDS_PER_HOUR).cast(
        "int"
    )
