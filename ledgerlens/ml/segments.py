"""K-means customer segmentation on scaled recency, frequency and monetary value (RFM).

The segments become training labels, so they must not depend on the input file layout, as MLlib's
per-partition seeding does. Spark first aggregates customers into a fixed grid. Multiple restarts on those
aggregates select the initial centroids without rescanning the data. Lloyd's iterations then run as
aggregations over all customers, with every cluster count sharing the same pass.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerlens.functions.columns import (
    to_aliased_columns,
    explode_variants,
    with_column_evaluated_once,
)
from ledgerlens.operators.rfm import CLUSTER_FEATURES
from ledgerlens.schema import SEED

CLUSTERS = 3
RESTARTS = 16
MAX_PASSES = 100
# K-means has converged once at most this fraction of customers would be reassigned.
CONVERGENCE_FRACTION = 0.005

# Cells are a sixth of a standard deviation wide and the outer ones are unbounded, so there are at most 60^3.
_GRID_CELL_SQL = "least(greatest(floor({} * 6), -24), 35)"
# Round so the result does not depend on Spark's floating-point summation order.
_MEAN_EXPRESSIONS = {name: f"round(avg({name}), 10)" for name in CLUSTER_FEATURES}


def with_cluster(
    points: DataFrame, num_clusters: int = CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``rfm_cluster``. ``points`` is scanned several times and should be materialized."""
    nearest_sql = _nearest_centre_sql(
        fit_centres(points, [num_clusters], seed)[num_clusters]
    )
    return with_column_evaluated_once(
        points, "rfm_cluster", expr(f"{nearest_sql}.cluster")
    )


def with_each_clustering(
    points: DataFrame, cluster_counts: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Return one row per point and ``cluster_count``, with the assigned ``rfm_cluster``."""
    centroids = fit_centres(points, cluster_counts, seed)
    return _explode_cluster_counts(
        points,
        {
            k: f"{_nearest_centre_sql(centroids[k])}.cluster AS rfm_cluster"
            for k in centroids
        },
    )


def fit_centres(
    points: DataFrame, cluster_counts: Sequence[int], seed: int = SEED
) -> dict[int, np.ndarray]:
    """Fit k centroids for each k in ``cluster_counts``, or fewer if there are fewer than k distinct points."""
    grid_summary = points.groupBy(
        *[expr(_GRID_CELL_SQL.format(name)) for name in CLUSTER_FEATURES]
    ).agg(*to_aliased_columns({**_MEAN_EXPRESSIONS, "customers": "count(*)"}))
    cells = np.array(
        sorted(grid_summary.select(*CLUSTER_FEATURES, "customers").collect()),
        dtype=float,
    )
    if not len(cells):
        return {k: np.zeros((1, len(CLUSTER_FEATURES))) for k in cluster_counts}

    current = {
        k: _initial_centroids(cells[:, :-1], cells[:, -1], k, seed)
        for k in cluster_counts
    }
    previous, converged = {}, {}
    for _ in range(MAX_PASSES):
        for k, clusters in _run_lloyd_iteration(points, current, previous).items():
            means = np.array(
                [[row[name] for name in CLUSTER_FEATURES] for row in clusters]
            )
            num_reassigned = sum(row.moved for row in clusters)
            num_customers = sum(row.customers for row in clusters)
            if len(means) < k and any(row.varies for row in clusters):
                current[k] = np.vstack([means, _find_farthest_point(points, means)])
                previous.pop(k, None)
            elif (
                k in previous and num_reassigned <= CONVERGENCE_FRACTION * num_customers
            ):
                converged[k] = previous[k]
                del current[k]
            else:
                previous[k], current[k] = current[k], means
        if not current:
            return {k: converged[k] for k in cluster_counts}
    raise RuntimeError(f"K-means did not settle in {MAX_PASSES} passes.")


def _run_lloyd_iteration(
    points: DataFrame, current: dict, previous: dict
) -> dict[int, list]:
    """For each k, return every non-empty cluster's mean, size and number of newly assigned points."""
    previous_sql = {
        k: f"{_nearest_centre_sql(centroids)}.cluster"
        for k, centroids in previous.items()
    }
    assignment_sql = {
        k: f"{_nearest_centre_sql(current[k])}.cluster AS now, {previous_sql.get(k, -1)} AS was"
        for k in current
    }
    aggs = {
        "varies": " OR ".join(
            f"max({name}) - min({name}) > 1e-9" for name in CLUSTER_FEATURES
        ),
        "moved": "count_if(now != was)",
        "customers": "count(*)",
        **_MEAN_EXPRESSIONS,
    }
    assignments = _explode_cluster_counts(
        points.select(*CLUSTER_FEATURES), assignment_sql
    )
    clusters = sorted(
        assignments.groupBy("cluster_count", "now")
        .agg(*to_aliased_columns(aggs))
        .collect()
    )
    return {k: [row for row in clusters if row.cluster_count == k] for k in current}


def _explode_cluster_counts(
    points: DataFrame, fields_by_k: dict[int, str]
) -> DataFrame:
    return explode_variants(
        points,
        [expr(f"struct({k} AS cluster_count, {fields_by_k[k]})") for k in fields_by_k],
    )


def _nearest_centre_sql(centroids: np.ndarray) -> str:
    """Build SQL for the nearest centroid's squared ``distance`` and ``cluster`` index."""

    def candidate_sql(cluster: int, centroid: list[float]) -> str:
        distance = " + ".join(
            f"pow({name} - double('{value!r}'), 2)"
            for name, value in zip(CLUSTER_FEATURES, centroid)
        )
        return f"struct({distance} AS distance, {cluster} AS cluster)"

    return f"array_min(array({', '.join(candidate_sql(*candidate) for candidate in enumerate(centroids.tolist()))}))"


def _find_farthest_point(points: DataFrame, centroids: np.ndarray) -> tuple:
    by_distance = expr(f"{_nearest_centre_sql(centroids)}.distance").desc()
    return tuple(
        points.select(*CLUSTER_FEATURES).orderBy(by_distance, *CLUSTER_FEATURES).first()
    )


def _initial_centroids(
    cells: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the lowest-inertia centroids from several weighted k-means++ runs on the grid cells."""
    rng = np.random.default_rng([seed, k])
    squared_norms = (cells**2).sum(axis=1, keepdims=True)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.maximum(
            squared_norms - 2 * cells @ centroids.T + (centroids**2).sum(axis=1), 0
        )

    def run_kmeans() -> np.ndarray:
        centroids, sampling_weights = cells[:0], weights
        while len(centroids) < min(k, len(cells)) and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    cells[
                        rng.choice(
                            len(cells), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(MAX_PASSES):
            membership = (
                squared_distances(centroids).argmin(axis=1)
                == np.arange(len(centroids))[:, None]
            ) * weights
            membership = membership[membership.any(axis=1)]
            centroids, previous = (
                membership @ cells / membership.sum(axis=1, keepdims=True),
                centroids,
            )
            if np.array_equal(centroids, previous):
                break
        return centroids

    best = min(
        (run_kmeans() for _ in range(RESTARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
    return np.array(sorted(best.tolist()))
