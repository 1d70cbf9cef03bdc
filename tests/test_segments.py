import numpy as np
import pytest

from ledgerlens.ml.segments import with_cluster
from ledgerlens.operators.profiles import customer_profiles
from ledgerlens.operators.rfm import CLUSTER_FEATURES, SCALED_COLUMNS
from ledgerlens.plans.features import label_customers, sweep_cluster_counts
from ledgerlens.queries import customers, customers_sql
from ledgerlens.sources.scratch import materialize
from ledgerlens.sources.tables import read_table
from tests.brute_force import compute_min_kmeans_cost, compute_squared_distances
from tests.builders import make_payment, make_payments_df, table
from tests.compare import assert_same, index_by_key, run_sql

POINT_SCHEMA = ", ".join(f"{name} double" for name in CLUSTER_FEATURES)


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    return customers.proxy_target_job(spark, data_dir)


def check_clustering(pdf, k: int, slack: float) -> float:
    """Assert that the clustering in a pandas DataFrame has converged and is near-optimal.

    Return its within-cluster sum of squares, which must not exceed ``slack`` times the reference k-means cost.
    """
    points = pdf[list(CLUSTER_FEATURES)].to_numpy()
    clusters = pdf.rfm_cluster.to_numpy()
    assert set(clusters) == set(range(k))
    distances = compute_squared_distances(
        points,
        np.array([points[clusters == cluster].mean(axis=0) for cluster in range(k)]),
    )
    assigned_distances = distances[np.arange(len(points)), clusters]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.99
    assert assigned_distances.sum() <= slack * compute_min_kmeans_cost(points, k)
    return assigned_distances.sum()


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_rfm_clustering_converges_to_three_near_optimal_clusters(
    spark, request, tables
):
    check_clustering(
        customers.rfm_clusters(spark, request.getfixturevalue(tables)).toPandas(),
        3,
        slack=1.1,
    )


def test_clusters_are_independent_of_partitioning(spark, labelled):
    points_df = labelled.select("customer_id", *CLUSTER_FEATURES, "rfm_cluster")
    assert_same(with_cluster(points_df.drop("rfm_cluster").repartition(5)), points_df)


@pytest.mark.parametrize(
    ("points", "clusters"),
    [
        ([], 0),
        ([(1.0, 1.0, 1.0)] * 4, 1),
        ([(0.01, 0.0, 0.0)] * 50 + [(0.02, 0.0, 0.0), (0.03, 0.0, 0.0)], 3),
    ],
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, points, clusters):
    assignments = with_cluster(table(spark, POINT_SCHEMA, points)).distinct().collect()
    assert sorted(row.rfm_cluster for row in assignments) == list(range(clusters))


def test_sweep_metrics_match_written_assignments(spark, odd_dir, tmp_path):
    version = sweep_cluster_counts(
        read_table(spark, odd_dir, "payments"), str(tmp_path)
    )
    metrics_by_k = index_by_key(version.read_table("comparison"), "cluster_count")
    assert sorted(metrics_by_k) == [2, 3, 4, 5, 6, 7, 8]
    for k, pdf in version.read_table("assignments").toPandas().groupby("cluster_count"):
        cluster_sizes = pdf.rfm_cluster.value_counts()
        disengagement = pdf.eval(
            "recency_scaled - frequency_scaled - monetary_scaled"
        ).groupby(pdf.rfm_cluster)
        assert metrics_by_k[k] == {
            "cluster_count": k,
            "customers": len(pdf),
            "within_squares": pytest.approx(check_clustering(pdf, k, slack=1.2)),
            "smallest_cluster": cluster_sizes.min(),
            "largest_cluster": cluster_sizes.max(),
            "high_risk_customers": cluster_sizes[disengagement.mean().idxmax()],
        }


def test_modelling_table_contains_profiles_and_rfm_features(labelled, data_dir):
    for query in (
        customers_sql.CUSTOMER_PROFILES,
        f"SELECT * EXCLUDE (snapshot_date) FROM ({customers_sql.RFM_METRICS})",
        customers_sql.SCALED_RFM,
    ):
        expected = run_sql(query, data_dir)
        assert_same(labelled.select(*expected.column_names), expected)


def test_least_engaged_cluster_is_high_risk(spark, labelled, data_dir):
    pdf = labelled.select(
        "rfm_cluster", "is_high_risk", *SCALED_COLUMNS, *CLUSTER_FEATURES
    ).toPandas()
    means = pdf.groupby("rfm_cluster").mean()
    high_risk_cluster = means.eval(
        "recency_scaled - frequency_scaled - monetary_scaled"
    ).idxmax()
    assert (pdf.is_high_risk == (pdf.rfm_cluster == high_risk_cluster)).all()

    for cluster, segment in index_by_key(
        customers.rfm_segment_profile(spark, data_dir), "rfm_cluster"
    ).items():
        assert segment["customers"] == (pdf.rfm_cluster == cluster).sum()
        assert segment["is_high_risk"] == (cluster == high_risk_cluster)
        assert [segment[f"mean_{name}"] for name in SCALED_COLUMNS] == pytest.approx(
            list(means.loc[cluster, list(SCALED_COLUMNS)])
        )


def test_labelling_requires_two_classes_and_one_profile_per_customer(spark, tmp_path):
    profiles_df = materialize(
        customer_profiles(
            make_payments_df(spark, make_payment("t1", "a"), make_payment(None, "b"))
        )
    )
    with pytest.raises(ValueError, match="both 0 and 1"):
        label_customers(profiles_df.where("customer_id = 'a'"), str(tmp_path))
    with pytest.raises(ValueError, match="one to one"):
        label_customers(profiles_df.union(profiles_df), str(tmp_path))
