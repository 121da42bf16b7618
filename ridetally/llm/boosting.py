"""Gradient-boosted trees and isotonic calibration for a bounded sample with a few dense features."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 2.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of oblivious trees: level ``d`` of tree ``t`` splits on feature ``features[t, d]`` at ``cuts[t, d]``."""

    bias: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        leaf_ids = (rows[:, self.features] > self.cuts) @ (
            1 << np.arange(self.features.shape[1])
        )
        return self.bias + self.leaves[np.arange(len(self.leaves)), leaf_ids].sum(
            axis=1
        )


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 2,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit boosted trees by Newton steps on the logistic loss, choosing splits from gradient and Hessian histograms.

    Every feature is assumed to correlate positively with label 1: a split has positive gain only where its upper side
    scores higher. Each split also considers only a random half of the features. Both limit overfitting on small samples.
    """
    num_features = rows.shape[1]
    rng = np.random.default_rng(0)
    thresholds = np.stack([_candidate_thresholds(column) for column in rows.T])
    bins = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(thresholds, rows.T)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), bias)
    splits = []
    leaf_values = []
    for _ in range(num_trees):
        probs, leaf_ids = sigmoid(margins), np.zeros(len(labels), np.int64)
        grad_hess = labels - probs, probs * (1 - probs)
        for level in range(depth):
            candidates = rng.permutation(num_features)[: (num_features + 1) // 2]
            gains = np.stack(
                [
                    _compute_split_gains(
                        leaf_ids * _NUM_BINS + bins[feature], grad_hess, 1 << level
                    )
                    for feature in candidates
                ]
            )
            best, split_bin = (
                np.unravel_index(gains.argmax(), gains.shape)
                if gains.max() > _MIN_SPLIT_GAIN
                else (0, -1)
            )
            splits.append((candidates[best], split_bin % _NUM_BINS))
            leaf_ids |= (bins[candidates[best]] > split_bin % _NUM_BINS) << level
        gradient, hessian = (
            np.bincount(leaf_ids, weights, 1 << depth) for weights in grad_hess
        )
        leaf_values.append(learning_rate * gradient / (hessian + _L2_PENALTY))
        margins += leaf_values[-1][leaf_ids]
    features, split_bins = np.array(splits).T.reshape(2, num_trees, depth)
    return BoostedTrees(
        bias, features, thresholds[features, split_bins], np.stack(leaf_values)
    )


def _compute_split_gains(
    bin_ids: np.ndarray, grad_hess: tuple[np.ndarray, np.ndarray], num_nodes: int
) -> np.ndarray:
    """Return the loss reduction from splitting all nodes after each bin of one feature."""
    left_sums = (
        np.stack(
            [
                np.bincount(bin_ids, weights, num_nodes * _NUM_BINS)
                for weights in grad_hess
            ]
        )
        .reshape(2, num_nodes, -1)
        .cumsum(2)
    )
    totals = left_sums[..., -1:]
    (left_value, left_score), (right_value, right_score), (_, parent_score) = (
        (gradient / (hessian + _L2_PENALTY), gradient**2 / (hessian + _L2_PENALTY))
        for gradient, hessian in (left_sums, totals - left_sums, totals)
    )
    return (
        np.sign(right_value - left_value)
        * np.maximum(left_score + right_score - parent_score, 0)
    ).sum(axis=0)


def _candidate_thresholds(column: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, evenly spaced by rank and padded with infinity (no split)."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    thresholds = midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), _NUM_BINS - 1)).astype(
            int
        )
    ]
    return np.concatenate([thresholds, np.full(_NUM_BINS - len(thresholds), np.inf)])


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear map from margins to probabilities."""

    margins: np.ndarray
    chances: np.ndarray

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit an isotonic regression by pooling adjacent violators. Empty input maps every margin to probability 0."""
    values, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for high, positives, size in zip(
        values.tolist(), np.bincount(inverse, labels).tolist(), counts.tolist()
    ):
        low = high
        while pools and pools[-1][2] * size >= positives * pools[-1][3]:
            low, _, prev_positives, prev_size = pools.pop()
            positives, size = positives + prev_positives, size + prev_size
        pools.append((low, high, positives, size))
    knots = {
        margin: positives / size
        for low, high, positives, size in pools
        for margin in (low, high)
    } or {0.0: 0.0}
    return Calibration(np.array(list(knots)), np.array(list(knots.values())))
