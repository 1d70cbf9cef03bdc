"""Parse, validate and encode scoring requests: JSON objects with only the 23 predictors and an optional customer ID."""

import sys

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode_outer

from ledgerlens.functions.columns import to_aliased_columns, with_column_evaluated_once
from ledgerlens.functions.numbers import finite_sql
from ledgerlens.functions.times import utc_date
from ledgerlens.schema import (
    CATEGORICAL_PREDICTORS,
    CUSTOMER,
    NUMERIC_PREDICTORS,
    PREDICTOR_TYPES,
    require_columns,
)
from ledgerlens.sources.scratch import materialize

FIELD_TYPES = {CUSTOMER: "string", **PREDICTOR_TYPES}

# The inclusive range of each numeric field.
_MAX_FLOAT = sys.float_info.max
_UNBOUNDED = (-_MAX_FLOAT, _MAX_FLOAT)
VALID_RANGES = {
    **dict.fromkeys(NUMERIC_PREDICTORS, (0.0, _MAX_FLOAT)),
    "average_signed_amount": _UNBOUNDED,
    "minimum_signed_amount": _UNBOUNDED,
    "maximum_signed_amount": _UNBOUNDED,
    "debit_ratio": (0.0, 1.0),
    "average_transaction_hour": (0.0, 23.0),
    "weekend_transaction_ratio": (0.0, 1.0),
    "night_transaction_ratio": (0.0, 1.0),
}

_JSON_NUMBER = r"^-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"

# Read numeric fields as strings to allow quoted numbers, and string fields as variants to check their JSON type.
_RAW_FIELDS_DDL = ", ".join(
    f"{name} {'variant' if dtype == 'string' else 'string'}"
    for name, dtype in FIELD_TYPES.items()
)
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_FIELD_NAMES = ", ".join(f"'{name}'" for name in FIELD_TYPES)

# The JSON parser stops after one value and ignores trailing text. To detect it, the body is parsed inside an
# array, followed by a sentinel derived from its hash, and is well-formed only if the sentinel is the second element.
_END_SENTINEL = "string(xxhash64(request_body))"
_PARSED = f"""from_json(concat('[', request_body, ',{{"end_mark":"', {_END_SENTINEL}, '"}}]'),
    'array<struct<{_RAW_FIELDS_DDL}, end_mark string>>', {_STRICT_JSON_OPTIONS})"""
_UNKNOWN_FIELDS = f"""if(_is_whole,
    array_distinct(filter(json_object_keys(request_body), name -> name NOT IN ({_FIELD_NAMES}))), NULL)"""
_VIOLATIONS = f"""CASE
    WHEN _unknown IS NULL THEN array(struct('' AS field_name, 'malformed' AS problem))
    WHEN size(_unknown) = 0 AND concat_ws('', _problems) = '' THEN array()
    ELSE concat(
        filter(
            zip_with(array({_FIELD_NAMES}), _problems, (name, found) -> struct(name AS field_name, found AS problem)),
            finding -> finding.problem IS NOT NULL),
        transform(_unknown, name -> struct(name AS field_name, 'unknown' AS problem)))
    END"""


def decode_requests(requests: DataFrame) -> DataFrame:
    """Parse and validate ``request_body``, adding ``violations``, ``accepted`` and the typed fields.

    ``violations`` lists every ``(field_name, problem)``. Field values are only meaningful in accepted rows.
    Numeric fields accept quoted numbers, but string fields reject numbers. There is no shuffle and malformed
    bodies never raise an error, so this works for both batch and streaming DataFrames.
    """
    require_columns(requests, ["request_body"], "request")
    input_cols = [f"`{name}`" for name in requests.columns]
    violation_exprs = ", ".join(map(_field_violation_sql, FIELD_TYPES))
    parsed = (
        with_column_evaluated_once(requests, "_parsed", expr(_PARSED))
        .selectExpr(
            *input_cols,
            "get(_parsed, 0) AS _sent",
            f"get(_parsed, 1).end_mark = {_END_SENTINEL} AS _is_whole",
        )
        .selectExpr(
            "*", *[f"{_field_value_sql(name)} AS {name}" for name in FIELD_TYPES]
        )
        .selectExpr(
            "*",
            f"array({violation_exprs}) AS _problems",
            f"{_UNKNOWN_FIELDS} AS _unknown",
        )
    )
    return with_column_evaluated_once(
        parsed, "violations", expr(_VIOLATIONS)
    ).selectExpr(
        *input_cols,
        "violations",
        "size(violations) = 0 AS accepted",
        *[
            f"try_cast({name} AS {dtype}) AS {name}"
            for name, dtype in FIELD_TYPES.items()
        ],
    )


def _field_value_sql(name: str) -> str:
    """Build SQL that extracts a field as a string or a double, or null if it is missing or has the wrong type."""
    if FIELD_TYPES[name] == "string":
        return f"if(schema_of_variant(_sent.{name}) = 'STRING', string(_sent.{name}), NULL)"
    return f"if(_sent.{name} RLIKE r'{_JSON_NUMBER}', try_cast(_sent.{name} AS double), NULL)"


def _field_violation_sql(name: str) -> str:
    """Build SQL that returns a field's violation code, or null if the field is valid."""
    is_missing = f"_sent.{name} IS NULL"
    invalid_code = "'wrong_type'"
    if FIELD_TYPES[name] == "string":
        is_missing += f" OR is_variant_null(_sent.{name})"
    elif name in VALID_RANGES:
        invalid_code = (
            f"if(abs({name}) < double('inf'), 'out_of_range', {invalid_code})"
        )
    missing_code = "NULL" if name == CUSTOMER else "'missing'"
    return f"if({_field_is_valid_sql(name)}, NULL, if({is_missing}, {missing_code}, {invalid_code}))"


def _field_is_valid_sql(name: str) -> str:
    """Build a SQL predicate that is true only when the field's value is valid."""
    if name in VALID_RANGES:
        low, high = VALID_RANGES[name]
        return f"{name} >= {low!r}D AND {name} <= {high!r}D"
    return (
        f"try_cast({name} AS int) = {name}"
        if FIELD_TYPES[name] == "int"
        else f"{name} IS NOT NULL"
    )


def accepted_requests(requests: DataFrame) -> DataFrame:
    """Return the valid requests with their typed fields."""
    return decode_requests(requests).filter("accepted").drop("violations", "accepted")


def encode_requests(profiles: DataFrame) -> DataFrame:
    """Serialize each profile to a JSON ``request_body`` and flag whether it would pass validation."""
    numeric_exprs = [f"{finite_sql(name)} AS {name}" for name in NUMERIC_PREDICTORS]
    return profiles.selectExpr(
        f"string({CUSTOMER}) AS {CUSTOMER}", *numeric_exprs, *CATEGORICAL_PREDICTORS
    ).selectExpr(
        CUSTOMER,
        "to_json(struct(*), map('ignoreNullFields', 'false')) AS request_body",
        f"coalesce({' AND '.join(map(_field_is_valid_sql, PREDICTOR_TYPES))}, false) AS accepted",
    )


def rejections_by_day(requests: DataFrame) -> DataFrame:
    """Count requests per day and violation, alongside the daily request and rejection totals."""
    violations = decode_requests(requests).select(
        utc_date("received_at").alias("request_date"),
        posexplode_outer("violations").alias("place", "finding"),
    )
    agg_exprs = {
        "requests": "count(*)",
        "first_findings": "count_if(place = 0)",
        "valid": "count_if(place IS NULL)",
    }
    counts = materialize(
        violations.groupBy("request_date", "finding.field_name", "finding.problem").agg(
            *to_aliased_columns(agg_exprs)
        )
    )
    daily_totals = counts.groupBy("request_date").agg(
        *to_aliased_columns(
            {
                "day_requests": "sum(first_findings + valid)",
                "day_rejected": "sum(first_findings)",
            }
        )
    )
    return (
        counts.filter("problem IS NOT NULL")
        .drop("first_findings", "valid")
        .join(daily_totals, "request_date")
        .withColumn("share", expr("requests / day_requests"))
    )
