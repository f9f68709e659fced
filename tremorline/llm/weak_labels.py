"""Weak supervision: infer labels from the agreement of overlapping labelling functions (Dawid and Skene, 1979).

Each labelling function votes good or bad, or abstains. Expectation-maximisation alternates between estimating the
probability that each vote pattern indicates a good item and each function's per-class accuracy. It only needs the
item count per pattern, so its input size does not grow with the corpus.
"""

from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1
# Pseudo-counts of correct and incorrect votes: a prior that every labelling function is better than chance.
_PRIOR_RIGHT, _PRIOR_WRONG = 2, 1
_TOLERANCE = 1e-8


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: the prior probability of a good item and each labelling function's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes, ignoring abstentions."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_weights
            - (votes == BAD) @ bad_weights
        )


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model to distinct vote patterns and their item counts, running EM until the posteriors converge."""

    def estimate_accuracy(weights: np.ndarray, label: int) -> np.ndarray:
        correct_votes = weights @ (patterns == label)
        total_votes = weights @ (patterns != ABSTAIN)
        return (correct_votes + _PRIOR_RIGHT) / (
            total_votes + _PRIOR_RIGHT + _PRIOR_WRONG
        )

    # Items can be bad for different reasons, so initialize any pattern with at least one BAD vote as bad.
    p_good = np.where((patterns == BAD).any(axis=1), 0.0, 1.0)
    while True:
        prior = (counts @ p_good + _PRIOR_RIGHT) / (
            counts.sum() + _PRIOR_RIGHT + _PRIOR_WRONG
        )
        model = LabelModel(
            prior,
            estimate_accuracy(counts * p_good, GOOD),
            estimate_accuracy(counts * (1 - p_good), BAD),
        )
        p_good, prev_p_good = model.posterior(patterns), p_good
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            return model
