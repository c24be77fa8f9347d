"""Estimate labeler reliability without ground truth and train a classifier on the soft labels.

The label model follows Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates
Using the EM Algorithm" (1979), with added priors. Its input is the candidate count for each
distinct evidence pattern, so its size is bounded regardless of corpus size.
"""

from itertools import product
from typing import NamedTuple

import numpy as np

from playhead.llm.logistic import fit_logistic, sigmoid

PRIOR_SHARE = 0.15
PRIOR_EXAMPLES = 50
PRIOR_WEIGHT = 0.2
MAX_ITERATIONS = 500
TOLERANCE = 1e-7


class LabelModel(NamedTuple):
    """The fraction of candidates that are PII (`share`) and each labeler's vote rate per class."""

    share: float
    on_personal: np.ndarray
    on_other: np.ndarray

    def weights(self) -> np.ndarray:
        """Return the intercept (log-odds with no votes), followed by each labeler's vote weight."""
        abstain_llr = np.log1p(-self.on_personal) - np.log1p(-self.on_other)
        vote_llr = np.log(self.on_personal / self.on_other)
        return np.array(
            [
                np.log(self.share / (1 - self.share)) + abstain_llr.sum(),
                *(vote_llr - abstain_llr),
            ]
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the candidate is PII for each row of votes."""
        weights = self.weights()
        return sigmoid(weights[0] + votes @ weights[1:])


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: LabelModel
) -> LabelModel:
    """Run expectation-maximisation from `prior`; row i of `votes` occurs `counts[i]` times.

    In each class, the prior's pseudo-count is `PRIOR_EXAMPLES` plus `PRIOR_WEIGHT` times the number
    of candidates. It must scale with the corpus because votes alone cannot identify the PII class.
    """
    prior_strength = PRIOR_EXAMPLES + PRIOR_WEIGHT * counts.sum()

    def estimate_rate(
        observed: np.ndarray, total: float, prior_rate: np.ndarray
    ) -> np.ndarray:
        return (observed + prior_strength * prior_rate) / (total + prior_strength)

    model = prior
    for _ in range(MAX_ITERATIONS):
        pii_counts = counts * model.posterior(votes)
        non_pii_counts = counts - pii_counts
        prev_weights = model.weights()
        model = LabelModel(
            estimate_rate(pii_counts.sum(), counts.sum(), prior.share),
            estimate_rate(pii_counts @ votes, pii_counts.sum(), prior.on_personal),
            estimate_rate(non_pii_counts @ votes, non_pii_counts.sum(), prior.on_other),
        )
        if np.abs(model.weights() - prev_weights).max() < TOLERANCE:
            break
    return model


def train_classifier(
    model: LabelModel, votes: np.ndarray, traits: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit logistic weights for the intercept, votes and traits to the label model's soft labels.

    The labels are derived from the votes, so training uses dropout: each candidate is repeated with
    every subset of its votes masked, forcing the classifier to learn from the traits too. The label
    model serves as the prior, so it determines the weights of evidence unseen in the corpus.
    """
    mean_votes = counts @ votes / max(counts.sum(), 1)
    views = [
        np.column_stack(
            [np.ones(len(counts)), np.where(mask, mean_votes, votes), traits]
        )
        for mask in product((False, True), repeat=votes.shape[1])
    ]
    labels, tiled_counts = (
        np.tile(arr, len(views)) for arr in (model.posterior(votes), counts)
    )
    prior = np.concatenate([model.weights(), np.zeros(traits.shape[1])])
    return fit_logistic(
        np.vstack(views), labels, tiled_counts / len(views), prior, pull=1.0
    )
