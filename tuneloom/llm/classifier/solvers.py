"""Classifier solvers for hinge loss minimization and probability calibration."""

import numpy as np

from tuneloom.llm.classifier.features import SparseBinaryMatrix

# The prior maps a margin of 1 to a probability of 95% and a margin of 0 to 50%.
_PRIOR_SIGMOID = np.array([3.0, 0.0])
_NEWTON_STEPS = 100


def fit_hinge(
    matrix: SparseBinaryMatrix,
    scales: np.ndarray,
    signs: np.ndarray,
    cost: float,
    tolerance: float,
    max_epochs: int,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize ``(|w|^2 + b^2) / 2 + cost * sum(max(0, 1 - sign * (w @ x + b)))``.

    Each `x` is a row of `matrix`, scaled column-wise by `scales` and L2-normalized. Uses dual coordinate descent
    with shrinking (Hsieh et al., 2008), which optimizes one example's dual variable at a time until no projected
    gradient exceeds `tolerance`.
    """
    squared_scales = scales.astype(np.float64) ** 2
    norms = matrix.lengths(squared_scales)
    curvatures = (matrix.dot(squared_scales) / norms**2 + 1).tolist()
    examples = list(
        zip(
            np.split(matrix.features, matrix.offsets[1:-1]),
            norms.tolist(),
            signs.tolist(),
            curvatures,
        )
    )
    # Store the weights premultiplied by the scales, so a margin is a plain sum over the row's features.
    scaled_weights = np.zeros(len(scales))
    bias = 0.0
    alphas = [0.0] * len(matrix)
    rng = np.random.default_rng(0)
    active_set = range(len(matrix))
    for _ in range(max_epochs):
        indices = rng.permutation(active_set).tolist()
        active_set = []
        max_violation = 0.0
        for i in indices:
            (features, norm, sign, curvature), old_alpha = examples[i], alphas[i]
            gradient = (
                sign * (float(scaled_weights.take(features).sum()) / norm + bias) - 1
            )
            new_alpha = alphas[i] = min(
                max(old_alpha - gradient / curvature, 0.0), cost
            )
            if new_alpha != old_alpha:
                scaled_weights[features] += (
                    (new_alpha - old_alpha)
                    * sign
                    / norm
                    * squared_scales.take(features)
                )
                bias += (new_alpha - old_alpha) * sign
                max_violation = max(max_violation, abs(gradient))
            if new_alpha != old_alpha or abs(gradient) <= tolerance:
                active_set.append(i)
        if max_violation <= tolerance:
            if len(indices) == len(matrix):
                break
            active_set = range(len(matrix))
    return (
        np.divide(scaled_weights, scales, out=np.zeros(len(scales)), where=scales != 0),
        bias,
    )


def fit_sigmoid(
    margins: np.ndarray, n_positive: np.ndarray, n_rows: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds (Platt, 1999). A prior regularizes small samples."""
    inputs = np.stack([margins, np.ones(len(margins))])
    params = _PRIOR_SIGMOID
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(params @ inputs)
        gradient = inputs @ (n_rows * probs - n_positive) + params - _PRIOR_SIGMOID
        step = np.linalg.solve(
            (inputs * n_rows * probs * (1 - probs)) @ inputs.T + np.eye(2), gradient
        )
        params = params - step / max(np.abs(step).max(), 1)
    return float(params[0]), float(params[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
