"""Reports on customer profiles, RFM metrics and the proxy risk label."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.ml.segments import with_cluster
from ledgerlens.operators import profiles, rfm, sketches
from ledgerlens.plans import features
from ledgerlens.schema import CUSTOMER
from ledgerlens.sources.scratch import materialize, create_scratch_dir
from ledgerlens.sources.tables import read_table


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 28-feature behavioural profile for each customer."""
    return profiles.customer_profiles(read_table(spark, data_dir, "payments"))


def build_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job on the input CSV files and read back the feature file it writes."""
    lines = read_table(spark, data_dir, "payment_csv_lines")
    return features.build_features(
        lines, create_scratch_dir(spark, "features")
    ).read_csv("customer_features")


def dominant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequent category, channel, provider and strategy, and how dominant each is."""
    return profiles.dominant_values(read_table(spark, data_dir, "payments"))


def feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each customer in the payments has exactly one profile, and count missing values."""
    payments = read_table(spark, data_dir, "payments")
    return profiles.audit_profiles(payments, profiles.customer_profiles(payments))


def customer_variety_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of products and active days per customer."""
    return sketches.customer_variety(read_table(spark, data_dir, "payments"))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value as of the day after the latest payment."""
    return rfm.rfm_metrics(read_table(spark, data_dir, "payments"))


def rfm_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's scaled RFM features."""
    return rfm.with_scaled_rfm(rfm_metrics(spark, data_dir)).select(
        CUSTOMER, *rfm.CLUSTER_FEATURES
    )


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into three segments using k-means on the scaled RFM features."""
    return with_cluster(rfm_scaled(spark, data_dir))


def rfm_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size, mean RFM metrics and high-risk flag."""
    return rfm.describe_segments(
        rfm.with_proxy_label(
            with_cluster(rfm.with_scaled_rfm(rfm_metrics(spark, data_dir)))
        )
    )


def rfm_cluster_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cluster compactness and high-risk customer counts for two to eight clusters."""
    payments = read_table(spark, data_dir, "payments")
    return features.sweep_cluster_counts(
        payments, create_scratch_dir(spark, "sweep")
    ).read_table("comparison")


def rfm_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of each customer's RFM metrics."""
    return rfm.rfm_snapshots(read_table(spark, data_dir, "payments"))


def proxy_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the labelling job and read back the modelling table: profiles with their RFM segment and proxy label."""
    stored_profiles = materialize(customer_features(spark, data_dir))
    return features.label_customers(
        stored_profiles, create_scratch_dir(spark, "labels")
    ).read_csv("modelling_table")
