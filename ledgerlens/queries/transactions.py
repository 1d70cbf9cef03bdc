"""Transaction ingestion and validation queries."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import deliveries, sketches, transactions
from ledgerlens.plans import ingest
from ledgerlens.sources.scratch import create_scratch_dir
from ledgerlens.sources.tables import read_table, with_row_position


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed records from the delivered CSV files that pass validation."""
    lines_df = read_table(spark, data_dir, "payment_csv_lines")
    version = ingest.load_transactions(
        lines_df, create_scratch_dir(spark, "transactions")
    )
    return version.read_table("transactions").drop("extra_columns")


def file_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered CSV file passes validation, with the reason for any rejection."""
    return deliveries.validate_files(read_table(spark, data_dir, "payment_csv_lines"))


def invalid_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparsable transaction timestamps per provider."""
    return transactions.invalid_times_by_provider(
        read_table(spark, data_dir, "payments")
    )


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs and count the extra rows for each."""
    return transactions.find_duplicate_ids(read_table(spark, data_dir, "payments"))


def transaction_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's UTC timestamp and the calendar and debit flags used to build profiles."""
    return transactions.with_flags(read_table(spark, data_dir, "payments")).select(
        "transaction_id",
        "customer_id",
        "transaction_time",
        "transaction_date",
        "transaction_hour",
        "is_weekend",
        "is_night",
        "absolute_amount",
        "is_debit",
    )


def transaction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split payments into accepted and quarantine tables, then read back each payment's outcome."""
    payments_df = with_row_position(read_table(spark, data_dir, "payments"))
    version = ingest.quarantine_transactions(
        payments_df, create_scratch_dir(spark, "quarantine")
    )
    id_columns = ("transaction_id", "customer_id", "received_at")
    accepted_df = version.read_table("transactions").selectExpr(
        *id_columns, "'accepted' AS outcome"
    )
    return accepted_df.union(
        version.read_table("quarantine").select(*id_columns, "outcome")
    )


def transaction_audit_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of customers and transaction IDs, per arrival month and cumulatively."""
    return sketches.monthly_audit(read_table(spark, data_dir, "payments"))
