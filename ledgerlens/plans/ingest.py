"""Jobs that ingest raw transactions into a typed table."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from ledgerlens.operators.deliveries import validate_and_parse_files
from ledgerlens.operators.transactions import TIME, as_typed, with_outcome
from ledgerlens.session import run_in_parallel
from ledgerlens.sources.outputs import VersionedOutput, Version

log = logging.getLogger(__name__)


def load_transactions(lines: DataFrame, output: str, strict: bool = False) -> Version:
    """Load CSV files from a DataFrame of numbered lines, rejecting any invalid file in full.

    Publishes ``transactions`` (Parquet) and ``rejected_files`` (CSV). With ``strict``, a rejected file raises
    an error and nothing is published.
    """
    with VersionedOutput(lines.sparkSession, output).publish() as version:
        version.write_table("transactions", accept_deliveries(lines, version, strict))
    return version


def accept_deliveries(lines: DataFrame, version: Version, strict: bool) -> DataFrame:
    """Write ``rejected_files`` with the rejection reasons, and return the records from accepted files."""
    report, records = validate_and_parse_files(lines)
    rejected_files = report.filter("outcome != 'accepted'")
    if rejected_count := version.write_csv("rejected_files", rejected_files).count():
        message = f"{rejected_count} of the files failed validation; the reasons are in {version.path('rejected_files')}"
        if strict:
            raise ValueError(message)
        log.warning(message)
    return records


def quarantine_transactions(payments: DataFrame, output: str) -> Version:
    """Quarantine invalid rows instead of rejecting the entire feed. ``payments`` must have ``row_position``.

    Publishes ``transactions`` (typed and deduplicated by id) and ``quarantine`` (raw rows plus ``outcome``).
    """
    validated = with_outcome(payments)
    tables = {
        "transactions": as_typed(validated.filter("outcome = 'accepted'")).drop(
            "outcome"
        ),
        "quarantine": validated.filter("outcome != 'accepted'").drop(TIME),
    }
    with VersionedOutput(payments.sparkSession, output).publish() as version:
        run_in_parallel(
            payments.sparkSession,
            [partial(version.write_table, *table) for table in tables.items()],
        )
    return version
