"""Vectorised Gibbs sampling steps for a Pitman-Yor Chinese restaurant process.

A dish with ``c`` customers at ``t`` tables has weight ``S(c, t) * G ** t``, where ``S`` are the generalised Stirling
numbers and ``G`` is the dish's parent probability. A restaurant with ``T`` tables in total has weight
``d ** T * Gamma(strength / d + T)``. Sampling an auxiliary rate from that Gamma integral, and the parent distribution
from its own counts, makes the dishes conditionally independent, so all shards can resample in the same sweep.
"""

from dataclasses import dataclass

import numpy as np

EXACT_CUSTOMERS = 256
_CELLS_PER_DRAW = 1 << 20


@dataclass(frozen=True)
class PitmanYor:
    """Hyperparameters shared by all restaurants: a ``discount`` in (0, 1) and a positive ``strength``."""

    discount: float = 0.85
    strength: float = 10.0

    def __post_init__(self):
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError("discount must be in (0, 1) and strength positive")

    def predict(self, customers, tables, total_customers, total_tables, parent_prob):
        """Return a dish's predictive probability from its counts, the restaurant totals and its parent probability."""
        backoff_mass = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + backoff_mass) / (
            self.strength + total_customers
        )

    def draw_rate(self, total_tables, rng: np.random.Generator):
        """Sample the auxiliary rate at which a restaurant opens new tables."""
        return self.discount * rng.standard_gamma(
            self.strength / self.discount + total_tables
        )

    def draw_mass(self, customers, tables, rng: np.random.Generator):
        """Sample a dish's unnormalised mass in its restaurant's distribution."""
        return rng.standard_gamma(customers - self.discount * tables)

    def draw_spare_mass(self, total_tables, rng: np.random.Generator):
        """Sample the backoff mass, which is not assigned to any table and follows the parent distribution."""
        return rng.standard_gamma(self.strength + self.discount * total_tables)

    def draw_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Resample each dish's table count ``t`` in proportion to ``S(customers, t) * weights ** t``.

        Counts up to ``EXACT_CUSTOMERS`` use tabulated Stirling numbers. Larger counts use a saddle-point
        approximation, so the cost per dish does not grow with its number of customers.
        """
        tables = np.minimum(customers, 1)
        weights = np.maximum(weights, np.finfo(float).tiny)
        pending = np.flatnonzero(customers > 1)
        stirling = self.log_stirling(EXACT_CUSTOMERS)
        width = 2
        while width <= EXACT_CUSTOMERS:
            bucket = pending[customers[pending] <= width]
            pending = pending[customers[pending] > width]
            for chunk in np.array_split(
                bucket, len(bucket) * width // _CELLS_PER_DRAW + 1
            ):
                logits = stirling[customers[chunk], 1 : width + 1] + np.log(
                    weights[chunk, None]
                ) * np.arange(1, width + 1)
                cumulative = np.exp(logits - logits.max(axis=1, keepdims=True)).cumsum(
                    axis=1
                )
                tables[chunk] = 1 + (
                    cumulative < rng.random((len(chunk), 1)) * cumulative[:, -1:]
                ).sum(axis=1)
            width *= 2
        tables[pending] = self._draw_many_tables(
            customers[pending], weights[pending], rng
        )
        return tables

    def log_stirling(self, max_customers: int) -> np.ndarray:
        """Return ``log S(c, t)`` for all ``c`` and ``t`` up to ``max_customers``."""
        log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
        log_s[0, 0] = log_s[1, 1] = 0
        for c in range(1, max_customers):
            existing_table = log_s[c, 1 : c + 1] + np.log(
                c - self.discount * np.arange(1, c + 1)
            )
            log_s[c + 1, 1 : c + 2] = np.logaddexp(
                log_s[c, : c + 1], np.append(existing_table, -np.inf)
            )
        return log_s

    def _draw_many_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts as one plus a tilted Poisson, with variance reduced by conditioning on ``customers``."""
        low = np.full(len(weights), -200.0)
        high = np.zeros(len(weights))
        for _ in range(48):
            tilt = (low + high) / 2
            exceeds_target = (
                -weights * np.expm1(tilt) * np.exp((self.discount - 1) * tilt)
                > customers
            )
            low = np.where(exceeds_target, tilt, low)
            high = np.where(exceeds_target, high, tilt)
        mean = -weights * np.expm1(self.discount * low) / self.discount
        variance = np.clip(
            mean - customers / (1 + (1 - self.discount) * np.expm1(-low)), 0, None
        )
        samples = 1 + mean + (rng.poisson(mean) - mean) * np.sqrt(variance / mean)
        return np.clip(np.rint(samples), 1, customers)
