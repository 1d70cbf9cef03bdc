"""L2-regularised logistic regression whose penalty includes the intercept.

MLlib does not regularise the intercept and needs over a hundred passes per fit. With two dozen features,
Newton's method needs about ten, shared by all candidates and folds: each task computes partial sums of the
loss, gradient and Hessian for every fit, and Spark aggregates them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct

from ledgerlens.functions.columns import explode_variants
from ledgerlens.functions.numbers import sigmoid
from ledgerlens.ml.preprocessing import (
    MODEL_INPUTS,
    SCOPE,
    scope_value_sql,
    row_scope_sql,
)
from ledgerlens.operators.targets import balanced_weights
from ledgerlens.schema import CUSTOMER, TARGET
from ledgerlens.sources.scratch import materialize

MAX_PASSES = 100
_CONVERGENCE_TOLERANCE = 1e-6
_ROUNDING_TOLERANCE = 1e-12


class LinearScorer(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the positive-class ``probability`` using a native column expression."""

    inputs = Param(Params._dummy(), "inputs", "the input columns")
    weights = Param(
        Params._dummy(),
        "weights",
        "per scope, a coefficient for each input and then the intercept",
    )

    def __init__(
        self,
        weights: Sequence[Sequence[float]] = (),
        inputs: Sequence[str] = MODEL_INPUTS,
    ):
        super().__init__()
        self._set(
            weights=[
                [float(weight) for weight in scope_weights] for scope_weights in weights
            ],
            inputs=list(inputs),
        )

    def contributions(self) -> list[str]:
        """Return a SQL expression for each input's contribution to the log odds."""
        weights_by_input = zip(
            self.getOrDefault(self.inputs), zip(*self.getOrDefault(self.weights))
        )
        return [
            f"{scope_value_sql(weights)} * `{name}`"
            for name, weights in weights_by_input
        ]

    def probability(self) -> Column:
        intercept = scope_value_sql(
            [weights[-1] for weights in self.getOrDefault(self.weights)]
        )
        # Extreme inputs can overflow to both +inf and -inf; treat the resulting NaN as zero log odds.
        return sigmoid(
            expr(f"nanvl({' + '.join([intercept, *self.contributions()])}, 0D)")
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("probability", self.probability())


@dataclass(frozen=True)
class Logistic:
    """A candidate model that minimises ``|w|^2 / 2 + c * sum(row weight * logistic loss)``."""

    family: ClassVar[str] = "logistic_regression"
    c: float = 1.0
    balanced: bool = False

    @property
    def parameters(self) -> dict:
        return {"C": self.c, "class_weight": "balanced" if self.balanced else "none"}

    def fit(self, features_df: DataFrame) -> LinearScorer:
        """Fit on a materialized DataFrame containing ``MODEL_INPUTS`` and the target."""
        return fit_logistic_models(features_df, [self])[0]

    @staticmethod
    def score_folds(
        features_df: DataFrame, candidates: dict[int, "Logistic"], num_folds: int
    ) -> DataFrame:
        """Fit each candidate without the held-out rows, then score every row with each candidate."""
        scorers = fit_logistic_models(
            features_df.filter("NOT held_out"), list(candidates.values()), num_folds
        )
        scores = [
            struct(
                lit(candidate_id).alias("candidate"),
                scorer.probability().alias("probability"),
            )
            for candidate_id, scorer in zip(candidates, scorers)
        ]
        return materialize(
            explode_variants(features_df, scores).drop(CUSTOMER, *MODEL_INPUTS)
        )


def fit_logistic_models(
    features_df: DataFrame,
    candidates: Sequence[Logistic],
    scopes: int = 1,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> list[LinearScorer]:
    """Fit every candidate in every scope, sharing the passes over ``features_df``."""
    train_df = features_df.selectExpr(
        f"{row_scope_sql(scopes)} AS {SCOPE}",
        TARGET,
        *[f"`{name}`" for name in inputs],
        "1D AS intercept",
    )
    train_df.persist()
    try:
        weights = _minimise_loss(
            train_df,
            _compute_loss_weights(train_df, candidates, scopes),
            len(inputs) + 1,
        )
    finally:
        train_df.unpersist()
    return [LinearScorer(weights[:, idx], inputs) for idx in range(len(candidates))]


def _minimise_loss(
    train_df: DataFrame, loss_weights: np.ndarray, dim: int
) -> np.ndarray:
    """Solve for ``dim`` weights per scope and candidate using Newton's method with step halving."""
    weights = np.zeros((*loss_weights.shape[:2], dim))
    steps = np.zeros_like(weights)
    losses = np.full(weights.shape[:2], np.inf)
    unconverged = list(np.ndindex(*losses.shape))

    for _ in range(MAX_PASSES):
        trial_weights = weights + steps
        sums = _sum_derivatives(train_df, unconverged, trial_weights, loss_weights)
        for fit, total in zip(list(unconverged), sums):
            loss = total[0] + trial_weights[fit] @ trial_weights[fit] / 2
            if loss > losses[fit] * (1 + _ROUNDING_TOLERANCE):
                steps[fit] /= 2
                continue
            gradient = total[1 : dim + 1] + trial_weights[fit]
            step = -np.linalg.solve(
                total[dim + 1 :].reshape(dim, dim) + np.eye(dim), gradient
            )
            weights[fit], steps[fit], losses[fit] = trial_weights[fit], step, loss
            # Test the squared Newton decrement: unlike the step norm, it does not depend on feature scale.
            if -gradient @ step < max(
                _CONVERGENCE_TOLERANCE, _ROUNDING_TOLERANCE * loss
            ):
                unconverged.remove(fit)
        if not unconverged:
            return weights + steps
    raise RuntimeError(f"Logistic regression did not converge in {MAX_PASSES} passes.")


def _compute_loss_weights(
    train_df: DataFrame, candidates: Sequence[Logistic], scopes: int
) -> np.ndarray:
    """Return the loss multipliers (``c`` times class weight), indexed by scope, candidate and label."""
    class_counts = [{} for _ in range(scopes)]
    if any(candidate.balanced for candidate in candidates):
        for scope, label, count in train_df.groupBy(SCOPE, TARGET).count().collect():
            class_counts[scope][label] = count
    return np.array(
        [
            [
                np.multiply(
                    candidate.c,
                    balanced_weights(counts) if candidate.balanced else [1.0, 1.0],
                )
                for candidate in candidates
            ]
            for counts in class_counts
        ]
    )


def _sum_derivatives(
    train_df: DataFrame,
    fits: list[tuple[int, int]],
    weights: np.ndarray,
    loss_weights: np.ndarray,
) -> np.ndarray:
    """Sum the loss, gradient and flattened Hessian for each ``(scope, candidate)`` in ``fits``."""
    dim = weights.shape[-1]
    shape = (len(fits), 1 + dim + dim * dim)

    def sum_partition(batches):
        sums = np.zeros(shape)
        for batch in batches:
            scope, label, *columns = (column.to_numpy() for column in batch.columns)
            features = np.column_stack(columns)
            data_by_scope = {
                value: (features[scope == value], label[scope == value])
                for value in np.unique(scope)
            }
            for total, fit in zip(sums, fits):
                if fit[0] not in data_by_scope:
                    continue
                x, y = data_by_scope[fit[0]]
                sample_weight = loss_weights[fit][y]
                margin = x @ weights[fit]
                probability = (1 + np.tanh(margin / 2)) / 2
                total[0] += sample_weight @ np.logaddexp(0, (1 - 2 * y) * margin)
                total[1 : dim + 1] += (sample_weight * (probability - y)) @ x
                total[dim + 1 :] += (
                    (x.T * (sample_weight * probability * (1 - probability))) @ x
                ).ravel()
        nonzero_idx = np.flatnonzero(sums)
        yield pa.record_batch(
            {"place": nonzero_idx, "value": sums.ravel()[nonzero_idx]}
        )

    aggregated = (
        train_df.mapInArrow(sum_partition, "place bigint, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    totals = np.zeros(shape)
    totals.flat[aggregated.column(0).to_numpy()] = aggregated.column(1).to_numpy()
    return totals
