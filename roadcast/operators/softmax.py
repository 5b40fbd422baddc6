"""Newton's method for unregularised multinomial logistic regression, run locally within a single task.

Each iteration depends on the samples only through a vector of sums, so the same code handles both a group that fits in
one task and a group whose sums Spark aggregates across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np

BATCH_SIZE = 512
MAX_STEPS = 1000
# Stop when a full step is expected to reduce the mean log-loss by less than MIN_LOSS_IMPROVEMENT. Perfectly separable
# classes have no optimum, so in that case stop at LOW_LOSS_THRESHOLD.
MIN_LOSS_IMPROVEMENT = 5e-4
LOW_LOSS_THRESHOLD = 1e-2
# Also stop when backtracking has shrunk the step until the relative change in loss is within this tolerance.
ROUNDING_TOLERANCE = 1e-15
# Approximate the maximum sample magnitude with a p-norm of this order, since partial results can only be summed.
MAGNITUDE_NORM_ORDER = 8
# Keeps steps finite when features are duplicated or constant. Affects the optimisation path, but not the optimum.
DAMPING = 1e-7

# Evaluates ``compute_derivative_sums`` at the given weights. If also given the best mean log-loss so far, it may omit
# the gradient and Hessian when no step will be taken from those weights.
ObjectiveFn = Callable[[np.ndarray, float | None], np.ndarray]


class OptimizerState(NamedTuple):
    """The best weights so far, their mean log-loss, the next step to try, and whether the optimiser has converged."""

    weights: np.ndarray
    step: np.ndarray
    log_loss: float = np.inf
    converged: bool = False


def compute_derivative_sums(
    x: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the sample count, two sample magnitude sums, and the summed log-loss, gradient and Hessian."""
    return _make_objective(x, labels, len(weights) // x.shape[1])(weights, None)


def _make_objective(x: np.ndarray, labels: np.ndarray, n_blocks: int) -> ObjectiveFn:
    """Build the objective function, precomputing the terms that do not depend on the weights."""
    batches = (
        slice(start, start + BATCH_SIZE) for start in range(0, len(x), BATCH_SIZE)
    )
    objectives = [
        _make_batch_objective(x[batch], labels[batch], n_blocks) for batch in batches
    ]
    if len(objectives) == 1:
        return objectives[0]
    return lambda weights, best_loss: reduce(
        np.add, (objective(weights, None) for objective in objectives)
    )


def _make_batch_objective(
    x: np.ndarray, labels: np.ndarray, n_blocks: int
) -> ObjectiveFn:
    n, n_features = x.shape
    n_weights = n_blocks * n_features
    one_hot_labels = (labels[:, None] == np.arange(n_blocks) + 1).astype(float)
    label_indices = np.arange(n) * (n_blocks + 1) + labels
    squared_norms = 1 + np.einsum("ij,ij->i", x, x)
    magnitude_sums = (
        np.log(squared_norms).sum() / 2,
        (squared_norms ** (MAGNITUDE_NORM_ORDER // 2)).sum(),
    )

    def objective(weights: np.ndarray, best_loss: float | None) -> np.ndarray:
        logits = np.zeros((n, n_blocks + 1))
        logits[:, 1:] = x @ weights.reshape(-1, n_features).T
        # Use column-major order: NumPy compares long columns much faster than short rows.
        logits -= np.asfortranarray(logits).max(axis=1, keepdims=True)
        log_probs = logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
        loss = -log_probs.take(label_indices).sum()
        if best_loss is not None and not LOW_LOSS_THRESHOLD <= loss / n < best_loss:
            return np.array([n, *magnitude_sums, loss])

        probs = np.exp(log_probs[:, 1:])
        sums = np.empty(4 + n_weights + n_weights * n_weights)
        sums[:4] = n, *magnitude_sums, loss
        gradient = sums[4 : 4 + n_weights]
        hessian = sums[4 + n_weights :]
        gradient[:] = ((probs - one_hot_labels).T @ x).ravel()
        weighted_x = np.einsum("ik,ij->ikj", probs, x, order="C").reshape(n, n_weights)
        np.negative((weighted_x.T @ weighted_x).ravel(), out=hessian)
        diagonal_blocks = np.einsum(
            "kikj->kij", hessian.reshape(n_blocks, n_features, n_blocks, n_features)
        )
        diagonal_blocks += (weighted_x.T @ x).reshape(n_blocks, n_features, n_features)
        return sums

    return objective


def newton_step(state: OptimizerState, sums: np.ndarray) -> OptimizerState:
    """Accept the pending step if ``sums``, evaluated at the new weights, shows a lower loss. Otherwise backtrack.

    One extreme outlier can dominate the curvature and mask the improvement left on other samples until its class is
    predicted with certainty. The tolerance is therefore divided by the ratio of largest to typical sample magnitude.
    """
    n_weights = len(state.weights)
    log_loss = sums[3] / sums[0]
    if not log_loss < state.log_loss:
        return state._replace(
            step=state.step / 4,
            converged=bool(log_loss <= state.log_loss * (1 + ROUNDING_TOLERANCE)),
        )
    if log_loss < LOW_LOSS_THRESHOLD:
        return OptimizerState(
            state.weights + state.step, np.zeros(n_weights), float(log_loss), True
        )
    means = sums[4:] / sums[0]
    gradient = means[:n_weights]
    hessian = means[n_weights:].reshape(n_weights, n_weights)
    diagonal = means[n_weights :: n_weights + 1]
    diagonal += DAMPING * (np.abs(diagonal) + 1)
    step = -np.linalg.solve(hessian, gradient)
    magnitude_ratio = sums[2] ** (1 / MAGNITUDE_NORM_ORDER) / np.exp(sums[1] / sums[0])
    converged = 0 <= -gradient @ step / 2 < MIN_LOSS_IMPROVEMENT / magnitude_ratio
    return OptimizerState(
        state.weights + state.step, step, float(log_loss), bool(converged)
    )


def minimise(objective: ObjectiveFn, n_weights: int) -> OptimizerState:
    """Minimise the objective starting from zero weights. Stops unconverged after ``MAX_STEPS`` iterations."""
    state = OptimizerState(np.zeros(n_weights), np.zeros(n_weights))
    for _ in range(MAX_STEPS):
        state = newton_step(
            state, objective(state.weights + state.step, state.log_loss)
        )
        if state.converged:
            break
    return state


def fit(x: np.ndarray, labels: np.ndarray, n_classes: int) -> OptimizerState:
    """Fit a model to in-memory samples and return the final optimiser state."""
    n, n_features = x.shape
    if n_features > n:
        # A long neighbor list gives more features than samples. Only the subspace spanned by the samples matters.
        basis, coordinates = np.linalg.qr(x.T)
        state = fit(coordinates.T, labels, n_classes)
        return state._replace(weights=(state.weights.reshape(-1, n) @ basis.T).ravel())
    return minimise(
        _make_objective(x, labels, n_classes - 1), (n_classes - 1) * n_features
    )


def predict(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Predict classes exactly as serving does: sum products in feature order and break ties by lowest class."""
    logits = np.zeros((len(x), len(weights) // x.shape[1] + 1))
    for column, feature_weights in zip(x.T, weights.reshape(-1, x.shape[1]).T):
        logits[:, 1:] += column[:, None] * feature_weights
    return logits.argmax(axis=1)
