"""Jobs that build customer profiles and the modelling table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlens.functions.times import utc_date
from ledgerlens.ml.segments import CLUSTERS, with_cluster, with_each_clustering
from ledgerlens.operators.profiles import audit_profiles, customer_profiles
from ledgerlens.operators.rfm import (
    CLUSTER_FEATURES,
    SCALED_COLUMNS,
    compare_cluster_counts,
    rfm_metrics,
    with_proxy_label,
    with_recency,
    with_scaled_rfm,
)
from ledgerlens.operators.targets import check_target
from ledgerlens.operators.transactions import invalid_payments
from ledgerlens.plans.ingest import accept_deliveries
from ledgerlens.schema import CUSTOMER, PROFILE_TYPES, SEED, TRANSACTION_COLUMNS
from ledgerlens.session import run_in_parallel
from ledgerlens.sources.outputs import VersionedOutput, Version
from ledgerlens.sources.scratch import materialize
from ledgerlens.sources.tables import read_csv

log = logging.getLogger(__name__)

SWEPT_CLUSTER_COUNTS = tuple(range(2, 9))


def build_features(lines: DataFrame, output: str, strict: bool = False) -> Version:
    """Validate CSV files and aggregate them per customer. Rows are deduplicated, so resent files have no effect.

    Publishes ``customer_features`` and ``rejected_files`` (CSV), and ``audit.json``. With ``strict``, a
    rejected file raises an error and nothing is published.
    """
    with VersionedOutput(lines.sparkSession, output).publish() as version:
        records = materialize(
            accept_deliveries(lines, version, strict)
            .select(*TRANSACTION_COLUMNS)
            .distinct()
        )
        profiles = version.write_csv("customer_features", customer_profiles(records))
        audit = audit_profiles(records, profiles).first().asDict()
        version.write_json("audit.json", audit)
    log.info("Feature audit: %s", audit)
    return version


def profile_payments(payments: DataFrame, output: str, run_name: str = "") -> Version:
    """Aggregate a raw feed per customer, quarantining rows that lack a customer id or a valid timestamp.

    Publishes ``customer_features`` and ``unusable_payments`` (Parquet), and ``unusable_counts.json``.
    """
    spark = payments.sparkSession
    with VersionedOutput(spark, output).publish(run_name) as version:
        _, quarantined = run_in_parallel(
            spark,
            [
                lambda: version.write_table(
                    "customer_features", customer_profiles(payments)
                ),
                lambda: version.write_table(
                    "unusable_payments", invalid_payments(payments)
                ),
            ],
        )
        version.write_json(
            "unusable_counts.json",
            dict(quarantined.groupBy("reason").count().collect()),
        )
    return version


def read_feature_file(spark: SparkSession, path: str) -> DataFrame:
    """Read profiles from a CSV feature file with a header. Raises if the file or a required column is missing."""
    return materialize(read_csv(spark, path, PROFILE_TYPES))


def label_customers(
    profiles: DataFrame,
    output: str,
    run_name: str = "",
    clusters: int = CLUSTERS,
    seed: int = SEED,
) -> Version:
    """Segment stored profiles by RFM and label the least engaged segment as high risk.

    Profiles already contain the last payment time, transaction count and spend, so there is no need to read
    or join the payments. Publishes ``modelling_table`` (CSV).
    """
    rfm_inputs = profiles.withColumns(
        {
            "last_date": utc_date("last_transaction"),
            "frequency": col("transaction_count"),
            "monetary_value": col("total_transaction_value"),
        }
    )
    scaled = with_scaled_rfm(
        with_recency(rfm_inputs).select(*profiles.columns, *SCALED_COLUMNS)
    )
    modelling_table = with_proxy_label(with_cluster(scaled, clusters, seed))
    with VersionedOutput(profiles.sparkSession, output).publish(run_name) as version:
        run_in_parallel(
            profiles.sparkSession,
            [
                lambda: _require_one_label_per_customer(modelling_table),
                lambda: check_target(modelling_table, strict=True),
                lambda: version.write_csv("modelling_table", modelling_table),
            ],
        )
    return version


def sweep_cluster_counts(
    payments: DataFrame,
    output: str,
    cluster_counts: Sequence[int] = SWEPT_CLUSTER_COUNTS,
    seed: int = SEED,
) -> Version:
    """Cluster customers once per cluster count. Publishes ``assignments`` and ``comparison`` (Parquet)."""
    features = with_scaled_rfm(rfm_metrics(payments)).select(
        CUSTOMER, *CLUSTER_FEATURES
    )
    with VersionedOutput(payments.sparkSession, output).publish() as version:
        assignments = version.write_table(
            "assignments", with_each_clustering(features, cluster_counts, seed)
        )
        version.write_table("comparison", compare_cluster_counts(assignments))
    return version


def _require_one_label_per_customer(modelling_table: DataFrame) -> None:
    invalid_id_count = (
        modelling_table.groupBy(CUSTOMER)
        .count()
        .filter(f"count > 1 OR {CUSTOMER} IS NULL")
        .count()
    )
    if invalid_id_count:
        raise ValueError(
            f"Profiles and labels must match one to one, but {invalid_id_count} ids are null or repeated."
        )
