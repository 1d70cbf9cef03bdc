"""Test data builders. All customers, payments and reviews are synthetic."""

import json
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlens.schema import (
    MODELLING_TYPES,
    NUMERIC_PREDICTORS,
    PAYMENT_SCHEMA,
    RAW_REVIEW_SCHEMA,
    TRANSACTION_HEADERS,
    to_ddl,
)

CSV_HEADER = ",".join(TRANSACTION_HEADERS.values())
BANK_SCHEMA = "bank_id bigint, bank_name string, app_name string, app_id string, created_at timestamp, updated_at timestamp"
VALID_REQUEST = {
    "customer_id": "c1",
    **dict.fromkeys(NUMERIC_PREDICTORS, 0.5),
    "dominant_product_category": "phone_credit",
    "dominant_channel": "app",
    "dominant_provider": "prov_1",
    "dominant_pricing_strategy": 2,
}


def make_timestamp(hours: float = 0) -> datetime:
    """Return 2025-03-01 00:00 UTC offset by ``hours``."""
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def table(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def make_payment(
    transaction_id: str | None = "t", customer_id: str | None = "c", **overrides
) -> dict:
    return {
        "transaction_id": transaction_id,
        "customer_id": customer_id,
        "product_id": "p",
        "product_category": "airtime",
        "channel_id": "app",
        "provider_id": "prov_1",
        "amount": 10.0,
        "transaction_value": 10.0,
        "transaction_start_time": overrides.pop("time", "2025-03-01T00:00:00Z"),
        "pricing_strategy": 2,
        "memo": None,
        "received_at": make_timestamp(),
        **overrides,
    }


def make_payments_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, PAYMENT_SCHEMA, list(rows))


def make_review(
    review_id: str = "r", text: str | None = "good app", hours: float = 0, **overrides
) -> dict:
    return {
        "review_id": review_id,
        "app_id": "app.one",
        "review_text": text,
        "rating": 5,
        "review_time": "2025-02-10",
        "review_source": "phone_store",
        "collected_at": make_timestamp(hours),
        **overrides,
    }


def reviews(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, RAW_REVIEW_SCHEMA, list(rows))


def banks(spark: SparkSession) -> DataFrame:
    rows = [
        (1, "One", "One Go", "app.one", make_timestamp(), make_timestamp()),
        (2, "Two", None, "app.two", make_timestamp(), make_timestamp()),
    ]
    return table(spark, BANK_SCHEMA, rows)


def request_body(*omitted_fields: str, **overrides) -> str:
    payload = {**VALID_REQUEST, **overrides}
    return json.dumps(
        {name: value for name, value in payload.items() if name not in omitted_fields}
    )


def make_modelling_df(spark: SparkSession, num_rows: int = 300) -> DataFrame:
    """Generate customers with two informative predictors, missing values, a long-tailed feature and unlabelled rows."""
    rng = np.random.default_rng(7)
    records = []
    for i in range(num_rows):
        label = int(rng.random() < 0.35)
        record = {
            "customer_id": f"c{i}",
            **dict(
                zip(
                    NUMERIC_PREDICTORS,
                    rng.normal(size=len(NUMERIC_PREDICTORS)).tolist(),
                )
            ),
            "active_days": rng.normal() - 2 * label,
            "maximum_signed_amount": float(rng.lognormal(5, 2)),
            "unique_channels": 3.0,
            "dominant_product_category": ["a", "b", "", None][rng.integers(4)],
            "dominant_channel": "agent" if rng.random() < 0.2 + 0.5 * label else "app",
            "dominant_provider": f"prov_{rng.integers(12)}",
            "dominant_pricing_strategy": [2, 10, None][rng.integers(3)],
            "is_high_risk": label,
        }
        if i % 9 == 0:
            record["debit_ratio"] = [None, float("nan"), float("inf")][i // 9 % 3]
        if i % 25 == 0:
            record |= {
                "is_high_risk": [None, 2][i % 2],
                "dominant_provider": "unlabelled only",
            }
        records.append(record)
    return table(spark, to_ddl(MODELLING_TYPES), records)
