"""Weak supervision: reliabilities of labelers that vote, and a classifier
trained on what their votes imply. Both work on distinct rows with counts."""

from __future__ import annotations

import numpy as np


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each row is positive, by expectation-maximisation.

    ``votes`` holds 1 (yes), 0 (no) or -1 (no opinion) per labeler. The first
    guess is the share of yes among the votes given, and labelers are taken to
    err independently. Rows without any vote stay at the share of positives.
    """
    given = votes >= 0
    positive = np.where(given.any(1), (np.where(given, votes, 0).sum(1) + 0.5) / (given.sum(1) + 1), 0.5)
    for _ in range(rounds):
        share = (counts @ positive + 1) / (counts.sum() + 2)
        odds = np.full(len(votes), np.log(share / (1 - share)))
        for j in range(votes.shape[1]):
            for value in (0, 1):
                of = votes[:, j] == value
                among = [
                    ((counts * p)[of].sum() + (2.0 if value == side else 0.5)) / ((counts * p)[given[:, j]].sum() + 2.5)
                    for side, p in ((1, positive), (0, 1 - positive))
                ]
                odds[of] += np.log(among[0] / among[1])
        positive = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return positive


def train(features: np.ndarray, target: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of a logistic classifier (the last is its bias) for soft targets."""
    rows = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(rows.shape[1])
    share = counts / max(counts.sum(), 1)
    for _ in range(rounds):
        found = 1 / (1 + np.exp(-rows @ weights))
        weights += 4.0 * (rows.T @ (share * (target - found)) - 1e-4 * weights)
    return weights
