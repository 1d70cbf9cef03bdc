"""Cumulative-link (proportional odds) regression: P(level <= k) = sigmoid(threshold[k] - weights . x)."""

from dataclasses import dataclass

import numpy as np

_MIN_THRESHOLD_GAP = 1e-3
_MAX_STEPS = 1500
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        ).astype(float)

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * residuals[self.rows], self.shape[1]
        )


def level_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of each level, one row per score."""
    return np.diff(_sigmoid(thresholds - scores[:, None]), prepend=0.0, append=1.0)


def fit_cumulative_link(
    features: SparseRows, levels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights shared by all levels, and ascending thresholds, with an L1 ``penalty``.

    ``levels`` must cover 0, 1, ... with none missing. The loss is convex in the weights, the first threshold and
    the gaps between thresholds; it is minimised by projected gradient descent with momentum.
    """
    num_features = features.shape[1]
    cumulative_counts = np.cumsum(np.bincount(levels))[:-1]
    if not len(cumulative_counts):
        return np.zeros(num_features), np.zeros(0)
    params = np.concatenate(
        (
            np.zeros(num_features),
            np.diff(
                np.log(cumulative_counts / (len(levels) - cumulative_counts)),
                prepend=0.0,
            ),
        )
    )
    lower_bounds = np.concatenate(
        (
            np.zeros(num_features),
            [-np.inf],
            np.full(len(cumulative_counts) - 1, _MIN_THRESHOLD_GAP),
        )
    )
    preconditioner = np.append(
        1 + np.bincount(features.columns, features.values**2, num_features),
        len(levels) - cumulative_counts,
    )

    loss, _ = _loss_and_gradient(params, features, levels, penalty)
    lookahead = params
    momentum_steps = 0
    step_size = 1.0
    for _ in range(_MAX_STEPS):
        lookahead_loss, gradient = _loss_and_gradient(
            lookahead, features, levels, penalty
        )
        while True:
            trial = np.maximum(
                lookahead - step_size * gradient / preconditioner, lower_bounds
            )
            trial_loss, _ = _loss_and_gradient(trial, features, levels, penalty)
            delta = trial - lookahead
            if (
                trial_loss
                <= lookahead_loss
                + gradient @ delta
                + preconditioner @ delta**2 / (2 * step_size)
                + _TOLERANCE
            ):
                break
            step_size /= 2
        if abs(loss - trial_loss) <= _TOLERANCE * loss:
            break
        momentum_steps = momentum_steps + 1 if trial_loss < loss else 0
        lookahead = np.maximum(
            trial + momentum_steps / (momentum_steps + 3) * (trial - params),
            lower_bounds,
        )
        params = trial
        loss = trial_loss
        step_size = step_size * 1.1
    return params[:num_features], np.cumsum(params[num_features:])


def _loss_and_gradient(
    params: np.ndarray, features: SparseRows, levels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    weights, gaps = np.split(params, [features.shape[1]])
    thresholds = np.concatenate(([-np.inf], np.cumsum(gaps), [np.inf]))
    scores = features.times(weights)
    logit_above = scores - thresholds[levels + 1]
    logit_below = thresholds[levels] - scores
    # sigmoid(a) - sigmoid(b) = sigmoid(a) * sigmoid(-b) * (1 - exp(b - a)), which is numerically stable in the tails.
    gap_factor = -np.expm1(-np.diff(thresholds))[levels]
    loss = (
        np.sum(
            np.logaddexp(0, logit_above)
            + np.logaddexp(0, logit_below)
            - np.log(gap_factor)
        )
        + penalty * weights.sum()
    )
    prob_above = _sigmoid(logit_above)
    prob_below = _sigmoid(logit_below)
    gap_term = 1 / gap_factor - 1
    threshold_gradient = np.bincount(
        levels, prob_below + gap_term, len(thresholds)
    ) - np.bincount(levels + 1, prob_above + gap_term, len(thresholds))
    gap_gradient = np.cumsum(threshold_gradient[-2:0:-1])[::-1]
    return loss, np.concatenate(
        (features.transposed_times(prob_above - prob_below) + penalty, gap_gradient)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
