"""Column names and types for the tables shared between jobs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

CUSTOMER = "customer_id"
BANK = "bank_id"
TARGET = "is_high_risk"

# Global random seed, and the probability at or above which a customer is classified as high risk.
SEED = 42
RISK_THRESHOLD = 0.5

# Required transaction columns, mapped to their header names in delivered CSV files.
TRANSACTION_HEADERS = {
    "transaction_id": "TransactionId",
    "customer_id": "CustomerId",
    "product_id": "ProductId",
    "product_category": "ProductCategory",
    "channel_id": "ChannelId",
    "provider_id": "ProviderId",
    "amount": "Amount",
    "transaction_value": "Value",
    "transaction_start_time": "TransactionStartTime",
    "pricing_strategy": "PricingStrategy",
}
TRANSACTION_COLUMNS = tuple(TRANSACTION_HEADERS)

# The only columns allowed as risk model inputs, in model order.
NUMERIC_PREDICTORS = (
    "average_signed_amount",
    "std_signed_amount",
    "minimum_signed_amount",
    "maximum_signed_amount",
    "average_transaction_value",
    "std_transaction_value",
    "minimum_transaction_value",
    "maximum_transaction_value",
    "debit_transaction_count",
    "debit_ratio",
    "unique_products",
    "unique_product_categories",
    "unique_channels",
    "unique_providers",
    "active_days",
    "active_span_days",
    "average_transaction_hour",
    "weekend_transaction_ratio",
    "night_transaction_ratio",
)
CATEGORY_TYPES = {
    "dominant_product_category": "string",
    "dominant_channel": "string",
    "dominant_provider": "string",
    "dominant_pricing_strategy": "int",
}
CATEGORICAL_PREDICTORS = tuple(CATEGORY_TYPES)
PREDICTORS = NUMERIC_PREDICTORS + CATEGORICAL_PREDICTORS
PREDICTOR_TYPES = {**dict.fromkeys(NUMERIC_PREDICTORS, "double"), **CATEGORY_TYPES}
MODELLING_TYPES = {CUSTOMER: "string", **PREDICTOR_TYPES, TARGET: "int"}

# Modelling table columns that would leak the proxy label (target leakage).
EXCLUDED_COLUMNS = (
    "recency",
    "frequency",
    "monetary_value",
    "rfm_cluster",
    "transaction_count",
    "total_transaction_value",
)

# Customer profile schema, in feature file column order.
PROFILE_TYPES = {
    CUSTOMER: "string",
    "transaction_count": "bigint",
    **dict.fromkeys(("signed_total_amount", *NUMERIC_PREDICTORS[:4]), "double"),
    **dict.fromkeys(("total_transaction_value", *NUMERIC_PREDICTORS[4:8]), "double"),
    "debit_transaction_count": "bigint",
    "debit_ratio": "double",
    **dict.fromkeys(NUMERIC_PREDICTORS[10:15], "bigint"),
    **dict.fromkeys(NUMERIC_PREDICTORS[16:], "double"),
    "first_transaction": "timestamp",
    "last_transaction": "timestamp",
    **CATEGORY_TYPES,
    "active_span_days": "double",
}

# Field values treated as null in external CSV files.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN")

DECISION_SCHEMA = "risk_probability double, is_high_risk int, risk_label string"
PAYMENT_SCHEMA = (
    "transaction_id string, customer_id string, product_id string, product_category string, "
    "channel_id string, provider_id string, amount double, transaction_value double, "
    "transaction_start_time string, pricing_strategy int, memo string, received_at timestamp"
)
REQUEST_SCHEMA = "request_id bigint, received_at timestamp, request_body string"
RAW_REVIEW_SCHEMA = (
    "review_id string, app_id string, review_text string, rating int, review_time string, "
    "review_source string, collected_at timestamp"
)

# Content columns used for change detection: a review is unchanged if all of them match.
REVIEW_CONTENT = ("bank_id", "review_text", "rating", "review_date", "review_source")


def to_ddl(types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    """Raise ``ValueError`` if ``df`` is missing required columns, listing them in sorted order."""
    missing_columns = sorted(set(required_columns) - set(df.columns))
    if missing_columns:
        raise ValueError(
            f"The {table_name} table lacks required columns: {', '.join(missing_columns)}"
        )
