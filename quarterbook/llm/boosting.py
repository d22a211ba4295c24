"""Gradient-boosted decision trees for binary classification, small enough to serialize with every task.

The trees are oblivious: all nodes at a level share the same split. Evaluating a tree takes a few comparisons and
one table lookup, vectorized across all rows and trees.
"""

from typing import NamedTuple

import numpy as np

# Feature values are integers in the range [0, FEATURE_VALUES).
FEATURE_VALUES = 64

_LEAF_PENALTY = 1.0


class BoostedTrees(NamedTuple):
    """A tree ensemble. Level ``d`` of tree ``t`` tests whether feature ``features[t, d]`` exceeds ``cuts[t, d]``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row of features."""
        leaf_indices = np.zeros((len(samples), len(self.leaves)), np.int16)
        for features, thresholds in zip(self.features.T, self.cuts.T):
            leaf_indices = 2 * leaf_indices + (samples[:, features] > thresholds)
        return self.leaves[np.arange(len(self.leaves)), leaf_indices].sum(axis=1)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees sequentially, each as a Newton step on the logistic loss of the current ensemble."""
    model = BoostedTrees(
        np.zeros((n_trees, depth), int),
        np.zeros((n_trees, depth), int),
        np.zeros((n_trees, 1 << depth)),
    )
    columns = np.ascontiguousarray(samples.T)
    margins = np.zeros(len(samples))
    for tree in range(n_trees):
        probabilities = sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        leaf_indices = np.zeros(len(samples), np.int64)
        for level in range(depth):
            gains = [
                _compute_split_gains(
                    leaf_indices * FEATURE_VALUES + values,
                    residuals,
                    hessians,
                    1 << level,
                )
                for values in columns
            ]
            feature, threshold = divmod(int(np.argmax(gains)), FEATURE_VALUES)
            model.features[tree, level], model.cuts[tree, level] = feature, threshold
            leaf_indices = 2 * leaf_indices + (columns[feature] > threshold)
        residual_sums, hessian_sums = (
            np.bincount(leaf_indices, weights, 1 << depth)
            for weights in (residuals, hessians)
        )
        model.leaves[tree] = (
            learning_rate * residual_sums / (hessian_sums + _LEAF_PENALTY)
        )
        margins += model.leaves[tree, leaf_indices]
    return model


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds (Platt scaling)."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior, coefs = np.array([1.0, 0.0]), np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(inputs @ coefs)
        # Regularize towards the identity mapping to keep the fit finite when the classes are perfectly separable.
        gradient = inputs.T @ (labels - probabilities) + prior - coefs
        coefs += np.linalg.solve(
            inputs.T * (probabilities * (1 - probabilities)) @ inputs + np.eye(2),
            gradient,
        )
    return float(coefs[0]), float(coefs[1])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def _compute_split_gains(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, n_leaves: int
) -> np.ndarray:
    """Compute the split gain for each threshold of one feature, summed over all leaves."""
    cum_residuals, cum_hessians = (
        np.bincount(bins, weights, n_leaves * FEATURE_VALUES)
        .reshape(n_leaves, -1)
        .cumsum(axis=1)
        for weights in (residuals, hessians)
    )
    left_gains = cum_residuals**2 / (cum_hessians + _LEAF_PENALTY)
    right_gains = (cum_residuals[:, -1:] - cum_residuals) ** 2 / (
        cum_hessians[:, -1:] - cum_hessians + _LEAF_PENALTY
    )
    return (left_gains + right_gains).sum(axis=0)
