"""Gradient-boosted trees and isotonic calibration, for a bounded sample with a few dense features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rowgate.llm.arrays import random_uint64, sigmoid


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees in heap order. A sample takes the right branch when its feature exceeds the threshold."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each sample."""
        n_trees, n_leaves = self.leaves.shape
        trees = np.arange(n_trees)
        nodes = np.ones((len(samples), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[trees, nodes])
        return self.base + self.leaves[trees, nodes - n_leaves].sum(axis=1)


@dataclass(frozen=True)
class Booster:
    """Histogram-based Newton boosting with logistic loss. ``feature_share`` is the per-tree feature sampling rate."""

    n_trees: int = 40
    depth: int = 2
    rate: float = 0.2
    l2: float = 5.0
    feature_share: float = 0.6
    n_bins: int = 128

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        n_features = samples.shape[1]
        n_leaves = 1 << self.depth
        bin_edges = np.array([self._edges(column) for column in samples.T])
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        base_margin = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        features = np.zeros((self.n_trees, n_leaves), np.int64)
        thresholds, leaves = np.zeros((2, self.n_trees, n_leaves))

        margins = np.full(len(labels), base_margin)
        for tree in range(self.n_trees):
            probabilities = sigmoid(margins)
            residuals = labels - probabilities
            hessians = probabilities * (1 - probabilities)
            feature_subset = np.argsort(random_uint64(tree, n_features))[
                : max(1, round(self.feature_share * n_features))
            ]
            nodes = np.zeros(len(labels), np.int64)
            for n_nodes in (1 << level for level in range(self.depth)):
                subset_idx, split_bins = self._best_splits(
                    bins[feature_subset], nodes, n_nodes, residuals, hessians
                )
                split_features = features[tree, n_nodes : 2 * n_nodes] = feature_subset[
                    subset_idx
                ]
                thresholds[tree, n_nodes : 2 * n_nodes] = bin_edges[
                    split_features, split_bins
                ]
                nodes = 2 * nodes + (
                    bins[split_features[nodes], np.arange(len(nodes))]
                    > split_bins[nodes]
                )
            newton_steps = np.bincount(nodes, residuals, n_leaves) / (
                np.bincount(nodes, hessians, n_leaves) + self.l2
            )
            leaves[tree] = self.rate * newton_steps
            margins += leaves[tree, nodes]
        return TreeEnsemble(base_margin, features, thresholds, leaves)

    def _edges(self, column: np.ndarray) -> np.ndarray:
        """Return each bin's upper edge, the midpoint of two adjacent values. The last bin is unbounded."""
        values = np.unique(column)
        midpoints = (values[1:] + values[:-1]) / 2
        if len(midpoints) >= self.n_bins:
            midpoints = midpoints[
                np.linspace(0, len(midpoints) - 1, self.n_bins - 1).astype(int)
            ]
        return np.append(midpoints, np.full(self.n_bins - len(midpoints), np.inf))

    def _best_splits(
        self,
        bins: np.ndarray,
        nodes: np.ndarray,
        n_nodes: int,
        residuals: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split for each node in a level: the feature's row in ``bins`` and the last left-side bin."""

        def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
            sums = [
                np.bincount(
                    nodes * self.n_bins + bin_ids, weights, n_nodes * self.n_bins
                )
                for bin_ids in bins
            ]
            return (
                np.reshape(sums, (len(bins), n_nodes, self.n_bins))
                .swapaxes(0, 1)
                .cumsum(axis=2)
            )

        left_residual = build_cumulative_histograms(residuals)
        left_hessian = build_cumulative_histograms(hessians)
        right_residual = left_residual[..., -1:] - left_residual
        right_hessian = left_hessian[..., -1:] - left_hessian
        gains = left_residual**2 / (left_hessian + self.l2) + right_residual**2 / (
            right_hessian + self.l2
        )
        # Reject splits with an empty child, except at the unbounded last bin, which represents "no split".
        gains[..., :-1][
            (left_hessian[..., :-1] == 0) | (right_hessian[..., :-1] == 0)
        ] = -1
        return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), self.n_bins)


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear map from margins to probabilities."""

    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit isotonic regression by pooling adjacent violators (PAVA). With no samples, every margin maps to 0.5."""
        if not len(labels):
            return cls(np.zeros(1), np.full(1, 0.5))
        values, groups = np.unique(margins, return_inverse=True)
        pools: list[tuple[float, float, float, int]] = []
        for high, positives, count in zip(
            values, np.bincount(groups, labels), np.bincount(groups)
        ):
            low = high
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                low, _, prev_positives, prev_count = pools.pop()
                positives = positives + prev_positives
                count = count + prev_count
            pools.append((low, high, positives, count))
        pool_stats = np.array(pools)
        return cls(
            pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
        )

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)
