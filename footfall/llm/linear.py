"""Linear models, fitted on samples of bounded size."""

from collections.abc import Sequence

import numpy as np

type SparseVector = tuple[np.ndarray, np.ndarray]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_svm(
    examples: Sequence[SparseVector],
    is_positive: Sequence[bool],
    n_features: int,
    cost: float = 1.0,
    epochs: int = 6,
) -> np.ndarray:
    """Fit a linear SVM with no intercept and return its weights.

    Each example is a unit-norm sparse vector of ``(indices, values)``. Uses the algorithm from
    Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
    """
    weights = np.zeros(n_features)
    dual_coefs = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for row in rng.permutation(len(examples)).tolist():
            (indices, values), sign = examples[row], 1 if is_positive[row] else -1
            margin_violation = 1 - sign * float(weights.take(indices) @ values)
            step = (
                min(max(dual_coefs[row] + margin_violation, 0), cost) - dual_coefs[row]
            )
            if step:
                dual_coefs[row] += step
                weights[indices] += sign * step * values
    return weights


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
) -> np.ndarray:
    """Fit a logistic regression with Newton's method and return its weights, intercept last."""
    # Floor the standard deviation so that a near-constant feature cannot get a huge weight.
    mean = features.mean(axis=0)
    std = features.std(axis=0).clip(0.02)
    inputs = np.column_stack([(features - mean) / std, np.ones(len(features))])
    penalty = np.append(np.full(len(mean), l2_penalty), 1e-6)

    def loss(candidate: np.ndarray) -> float:
        log_odds = inputs @ candidate
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + penalty @ candidate**2 / 2

    weights = np.zeros(len(penalty))
    for _ in range(100):
        probs = sigmoid(inputs @ weights)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + np.diag(penalty)
        step = np.linalg.solve(hessian, inputs.T @ (probs - labels) + penalty * weights)
        while loss(weights - step) > loss(weights) + 1e-9:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    coefs = weights[:-1] / std
    return np.append(coefs, weights[-1] - coefs @ mean)
