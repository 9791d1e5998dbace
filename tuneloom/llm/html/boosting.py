"""Histogram-based gradient-boosted binary classifier (Friedman, 2001), small enough to serialize in task closures."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from tuneloom.llm.model_files import load_arrays, save_arrays

_N_BINS = 32
_LEAF_PENALTY = 3.0
_MIN_EXAMPLES = 5000


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees stored in heap order: node `i` has children `2i` and `2i + 1`."""

    split_features: np.ndarray
    thresholds: np.ndarray
    leaf_values: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 100,
        depth: int = 6,
        learning_rate: float = 0.25,
    ) -> "BoostedTrees":
        """Fit the ensemble by minimizing logistic loss with Newton steps.

        Each tree uses half of the non-constant features and about a sixth of the examples (more on small datasets).
        Examples are sampled in proportion to their error and weighted by inverse sampling probability.
        """
        rng = np.random.default_rng(0)
        n_examples = features.shape[1]
        n_leaves = 1 << depth
        candidate_features = np.union1d(np.flatnonzero(np.ptp(features, axis=1)), [0])
        edges = np.array([_compute_bin_edges(values) for values in features])
        bins = np.array(
            [
                np.searchsorted(feature_edges, values)
                for feature_edges, values in zip(edges, features)
            ],
            np.uint8,
        )
        model = cls(
            *(
                np.zeros((n_trees, n_leaves), dtype)
                for dtype in (np.intp, np.float32, np.float64)
            )
        )
        log_odds = np.zeros(n_examples)
        for tree in range(n_trees):
            probs = 1 / (1 + np.exp(-log_odds))
            errors = np.abs(labels - probs) + 1e-9
            sample_probs = np.minimum(
                errors / errors.sum() * max(n_examples // 6, _MIN_EXAMPLES), 1
            )
            sampled, feature_idx = (
                rng.random(n_examples) < sample_probs,
                rng.permutation(candidate_features)[len(candidate_features) // 2 :],
            )
            residuals, hessians = (
                values[sampled] / sample_probs[sampled]
                for values in (labels - probs, probs - probs**2)
            )
            splits, split_bins, values = _grow_tree(
                bins[feature_idx].compress(sampled, axis=1), residuals, hessians, depth
            )
            model.split_features[tree], model.thresholds[tree] = (
                feature_idx[splits],
                edges[feature_idx[splits], split_bins],
            )
            model.leaf_values[tree] = learning_rate * values
            log_odds += model._tree_values(tree, features)
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        return cls(**load_arrays(spark, path))

    def save(self, spark: SparkSession, path: str) -> str:
        """Save the model to `path`, overwriting any existing model."""
        return save_arrays(spark, path, **vars(self))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return sum(
            self._tree_values(tree, features) for tree in range(len(self.leaf_values))
        )

    def _tree_values(self, tree: int, features: np.ndarray) -> np.ndarray:
        n_leaves = self.leaf_values.shape[1]
        example_idx = np.arange(features.shape[1])
        nodes = np.ones(len(example_idx), np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                features[self.split_features[tree][nodes], example_idx]
                > self.thresholds[tree][nodes]
            )
        return self.leaf_values[tree][nodes - n_leaves]


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges at quantiles, or at each distinct value if there are few. The last bin is unbounded."""
    distinct = np.unique(values)
    quantiles = np.linspace(0, 1, _N_BINS - 1)
    return np.append(
        np.quantile(
            distinct if len(distinct) < _N_BINS else values, quantiles, method="nearest"
        ),
        np.inf,
    )


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow a tree level by level. Return its split features, split bins (last bin to go left) and leaf values."""
    splits, split_bins = np.zeros((2, 1 << depth), np.intp)
    nodes, example_idx = np.zeros(bins.shape[1], np.intp), np.arange(bins.shape[1])
    for width in (1 << level for level in range(depth)):
        hist_idx = bins + nodes * _N_BINS
        residual_sums, hessian_sums = (
            np.stack(
                [
                    np.bincount(row, values, width * _N_BINS).reshape(width, -1)
                    for row in hist_idx
                ],
                1,
            ).cumsum(2)
            for values in (residuals, hessians)
        )
        gains = residual_sums**2 / (hessian_sums + _LEAF_PENALTY)
        gains += (residual_sums[..., -1:] - residual_sums) ** 2 / (
            hessian_sums[..., -1:] - hessian_sums + _LEAF_PENALTY
        )
        best_feature, best_bin = np.divmod(
            gains.reshape(width, -1).argmax(axis=1), _N_BINS
        )
        splits[width : 2 * width], split_bins[width : 2 * width] = (
            best_feature,
            best_bin,
        )
        nodes = 2 * nodes + (bins[best_feature[nodes], example_idx] > best_bin[nodes])
    residual_sums, hessian_sums = (
        np.bincount(nodes, values, 1 << depth) for values in (residuals, hessians)
    )
    return splits, split_bins, residual_sums / (hessian_sums + _LEAF_PENALTY)
