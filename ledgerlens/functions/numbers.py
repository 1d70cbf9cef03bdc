"""Numeric expressions that treat null, NaN and infinite values as missing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, expr, when

_DECIMAL_NUMBER = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"


def finite_sql(expression: str) -> str:
    """Build SQL that casts the expression to double, yielding null for non-finite values."""
    return f"if(abs(double({expression})) < double('inf'), double({expression}), NULL)"


def finite_or_null(col_name: str) -> Column:
    """Cast the named column to double, replacing non-finite values with null."""
    return expr(finite_sql(f"`{col_name}`"))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double. Return null otherwise, even for castable forms like ``5f``."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse a string such as ``2`` or ``2.0`` as an integer; return null if it is non-integral or overflows."""
    number = parse_number(text)
    return coalesce(
        text.try_cast(data_type), when(number % 1 == 0, number.try_cast(data_type))
    )


def sigmoid(margin: Column) -> Column:
    """Convert log odds to a probability."""
    return 1.0 / (1.0 + exp(-margin))
