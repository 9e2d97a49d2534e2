"""Logistic regression for small dense or wide sparse feature matrices."""

from collections.abc import Callable

import numpy as np

from ledgerloom.llm.sparse import SparseRows


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    offset: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit a model on top of the base margins `offset` and return its weights, with the bias last.

    Uses Newton's method with an L2 `penalty` and backtracking line search. Returns all zeros for empty input.
    """
    design = np.column_stack([features, np.ones(len(features), features.dtype)])

    def compute_newton_step(weights, probs):
        probs = probs.astype(design.dtype)
        weighted_design = design * np.sqrt(probs * (1 - probs))[:, None]
        gradient = design.T @ (probs - labels).astype(design.dtype) + penalty * weights
        return np.linalg.solve(
            weighted_design.T @ weighted_design + penalty * np.eye(len(weights)),
            gradient,
        ).astype(design.dtype)

    initial_weights = np.zeros(design.shape[1], design.dtype)
    return _line_search(
        initial_weights,
        lambda weights: design @ weights + offset,
        compute_newton_step,
        labels,
        penalty,
    )


def fit_sparse_logistic(
    features: SparseRows, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Like `fit_logistic`, but solve for each Newton step by conjugate gradient to avoid building the Hessian."""

    def transpose_matvec(vector):
        return np.append(features.column_sums(vector), vector.sum())

    def compute_newton_step(weights, probs):
        def hessian_matvec(direction):
            return (
                transpose_matvec(
                    probs * (1 - probs) * predict_margins(features, direction)
                )
                + penalty * direction
            )

        return _solve_linear_system(
            hessian_matvec, transpose_matvec(probs - labels) + penalty * weights
        )

    return _line_search(
        np.zeros(features.width + 1),
        lambda weights: predict_margins(features, weights),
        compute_newton_step,
        labels,
        penalty,
    )


def predict_margins(
    features: np.ndarray | SparseRows, weights: np.ndarray
) -> np.ndarray:
    """Compute log odds using the weights returned by `fit_logistic`."""
    return features @ weights[:-1] + weights[-1]


def _line_search(
    weights: np.ndarray,
    margin_fn: Callable,
    step_fn: Callable,
    labels: np.ndarray,
    penalty: float,
) -> np.ndarray:
    def evaluate(candidate):
        margins = margin_fn(candidate).astype(np.float64)
        return (
            np.sum(np.logaddexp(0, margins) - labels * margins)
            + penalty * (candidate @ candidate) / 2,
            candidate,
            sigmoid(margins),
        )

    loss, weights, probs = evaluate(weights)
    for _ in range(30):
        prev_loss, full_step = loss, step_fn(weights, probs)
        trials = (evaluate(weights - full_step / 2**halvings) for halvings in range(20))
        loss, weights, probs = next(
            (trial for trial in trials if trial[0] <= prev_loss), (loss, weights, probs)
        )
        if prev_loss - loss < 1e-3 * (1 + prev_loss):
            break
    return weights


def _solve_linear_system(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = rhs` by conjugate gradient to a relative residual of 0.1; later Newton steps correct the error."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(len(rhs)):
        if (residual_norm_sq := residual @ residual) <= 0.01 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
