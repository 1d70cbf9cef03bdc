"""Brute-force reference implementations for verifying the library on small inputs."""

import json
import math
from collections import Counter

import numpy as np

from ledgerlens.schema import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS, TARGET


def compute_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def find_request_violations(body: str) -> set[tuple[str, str]]:
    """Return all ``(field, problem)`` violations in a request body, using Python's JSON parser."""

    def parse_strict_json(text: str):
        try:
            return json.loads(text, parse_constant=int, parse_int=float)
        except ValueError:
            return None

    def validate_field(name: str, value) -> str | None:
        if value is None:
            return None if name == "customer_id" else "missing"
        if name not in (*NUMERIC_PREDICTORS, "dominant_pricing_strategy"):
            return None if isinstance(value, str) else "wrong_type"
        number = (
            parse_strict_json(value)
            if isinstance(value, str) and value == value.strip()
            else value
        )
        if not isinstance(number, float) or not math.isfinite(number):
            return "wrong_type"
        if name == "dominant_pricing_strategy":
            return (
                None
                if number.is_integer() and -(2**31) <= number < 2**31
                else "wrong_type"
            )
        is_signed = name in (
            "average_signed_amount",
            "minimum_signed_amount",
            "maximum_signed_amount",
        )
        upper_bound = (
            1 if name.endswith("_ratio") else 23 if name.endswith("_hour") else math.inf
        )
        return (
            None
            if (is_signed or number >= 0) and number <= upper_bound
            else "out_of_range"
        )

    payload = parse_strict_json(body)
    field_names = ("customer_id", *NUMERIC_PREDICTORS, *CATEGORICAL_PREDICTORS)
    if not isinstance(payload, dict):
        return {("", "malformed")}
    violations = {
        (name, problem)
        for name in field_names
        if (problem := validate_field(name, payload.get(name)))
    }
    return violations | {
        (name, "unknown") for name in payload if name not in field_names
    }


def build_feature_matrix(train_rows: list[dict], test_rows: list[dict]) -> np.ndarray:
    """Build the 23-feature matrix for ``test_rows`` using preprocessing fitted on ``train_rows``."""
    columns = []
    for name in NUMERIC_PREDICTORS:
        x_train, x_test = (
            np.array([row[name] for row in split], dtype=float)
            for split in (train_rows, test_rows)
        )
        median = np.median(x_train[np.isfinite(x_train)])
        x_train, x_test = (
            np.where(np.isfinite(split), split, median) for split in (x_train, x_test)
        )
        columns.append((x_test - x_train.mean()) / (x_train.std() or 1))
    for name in CATEGORICAL_PREDICTORS:
        value_counts = Counter(row[name] for row in train_rows if row[name] is not None)
        mode = min(value_counts, key=lambda value: (-value_counts[value], value))
        crosstab = Counter(
            (mode if row[name] is None else row[name], row[TARGET])
            for row in train_rows
        )
        neg_total, pos_total = (
            sum(crosstab[value, label] + 0.5 for value in value_counts)
            for label in (0, 1)
        )
        woe = {
            value: math.log(
                (crosstab[value, 0] + 0.5)
                / neg_total
                * pos_total
                / (crosstab[value, 1] + 0.5)
            )
            for value in value_counts
        }
        columns.append(
            [woe.get(mode if row[name] is None else row[name], 0) for row in test_rows]
        )
    return np.column_stack(columns)


def predict_logistic_probabilities(
    train_rows: list[dict],
    test_rows: list[dict],
    c: float = 1.0,
    balanced: bool = False,
) -> np.ndarray:
    """Fit L2-regularized logistic regression by coordinate descent and predict probabilities for ``test_rows``."""
    x_train, x_test = (
        np.column_stack([build_feature_matrix(train_rows, split), np.ones(len(split))])
        for split in (train_rows, test_rows)
    )
    y = np.array([row[TARGET] for row in train_rows])
    sample_weights = c * (
        len(y) / (2 * np.bincount(y))[y] if balanced else np.ones(len(y))
    )
    coefficients = np.zeros(x_train.shape[1])
    margin = np.zeros(len(y))
    curvature_bound = 1 + sample_weights @ x_train**2 / 4
    max_step = 1.0
    while max_step > 1e-9:
        max_step = 0.0
        for i, column in enumerate(x_train.T):
            gradient = (
                coefficients[i]
                + (sample_weights * ((1 + np.tanh(margin / 2)) / 2 - y)) @ column
            )
            step = -gradient / curvature_bound[i]
            coefficients[i] += step
            margin += step * column
            max_step = max(max_step, abs(step))
    return (1 + np.tanh(x_test @ coefficients / 2)) / 2


def compute_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_min_kmeans_cost(
    points: np.ndarray, num_clusters: int, num_runs: int = 10
) -> float:
    """Return the lowest within-cluster sum of squares across several randomly initialized k-means runs."""
    costs = []
    for seed in range(num_runs):
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), num_clusters, replace=False
        )
        for _ in range(200):
            assignments = compute_squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(compute_squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)
