"""In-memory logistic regression for bounded inputs, with soft labels and a prior on the weights."""

import numpy as np

MAX_STEPS = 100
TOLERANCE = 1e-8


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    pull: float,
) -> np.ndarray:
    """Fit maximum a posteriori weights by Newton's method; row i has sample weight `counts[i]`.

    Labels are probabilities. An L2 penalty of strength `pull` shrinks the weights towards `prior`,
    so weights that the data does not constrain keep their prior values.
    """

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + pull / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    for _ in range(MAX_STEPS):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probabilities - labels)) + pull * (
            weights - prior
        )
        hessian = (
            features.T * (counts * probabilities * (1 - probabilities))
        ) @ features
        step = np.linalg.solve(hessian + pull * np.eye(len(prior)), gradient)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > TOLERANCE:
            step /= 2
        weights = weights - step
        if np.abs(step).max() <= TOLERANCE:
            break
    return weights
