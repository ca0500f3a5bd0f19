"""Isolation forest anomaly detection: points isolated by few random splits are anomalies.

See Liu, Ting and Zhou, "Isolation Forest" (2008). Each split samples a feature with probability
proportional to its range, as in Guha et al., "Robust Random Cut Forest" (2016). This prevents a
rare but tiny deviation, such as one repeated line, from isolating a point. Features must be on a
common scale.
"""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of complete binary trees stored in heap order, one per row of each array.

    An unsplit node has an infinite threshold in `cuts`, so all its points reach its leftmost leaf.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    tree_points: int

    @classmethod
    def grow(
        cls, points: np.ndarray, num_trees: int, sample_size: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on an independent random sample of up to `sample_size` rows."""
        sample_size = min(sample_size, len(points))
        shape = num_trees, 2 << _max_tree_depth(sample_size)
        forest = cls(
            np.zeros(shape, int), np.full(shape, np.inf), np.zeros(shape), sample_size
        )
        rng = np.random.default_rng(seed)
        for tree in range(num_trees):
            forest._split(
                tree, 1, points[rng.permutation(len(points))[:sample_size]], rng
            )
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1; an average path length or unsplit forest gives 0.5."""
        if self.tree_points < 2:
            return np.full(len(points), 0.5)
        row_idx = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.ones(len(points), int)
            for _ in range(_max_tree_depth(self.tree_points)):
                nodes = 2 * nodes + (
                    points[row_idx, features[nodes]] > thresholds[nodes]
                )
            total_path_length += path_lengths[nodes]
        return 2 ** (
            -total_path_length / len(self.cuts) / _average_path_length(self.tree_points)
        )

    def _split(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        remaining_depth = _max_tree_depth(self.tree_points) - depth
        if not remaining_depth or (points == points[:1]).all():
            self.path_lengths[tree, node << remaining_depth] = (
                depth + _average_path_length(len(points))
            )
            return
        ranges = np.ptp(points, axis=0)
        feature = self.features[tree, node] = rng.choice(
            len(ranges), p=ranges / ranges.sum()
        )
        values = points[:, feature]
        threshold = self.cuts[tree, node] = rng.uniform(values.min(), values.max())
        self._split(tree, 2 * node, points[values <= threshold], rng)
        self._split(tree, 2 * node + 1, points[values > threshold], rng)


def _max_tree_depth(num_points: int) -> int:
    return max(num_points - 1, 0).bit_length()


def _average_path_length(num_points: int) -> float:
    """Return the expected path length in a random isolation tree with `num_points` points."""
    if num_points <= 2:
        return max(num_points - 1, 0)
    return (
        2 * (math.log(num_points - 1) + np.euler_gamma)
        - 2 * (num_points - 1) / num_points
    )
