"""Two histogram-based gradient boosting classifiers, each fitted to a bounded in-memory sample."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np

# Added to a leaf's Hessian sum to shrink the values of leaves with few rows.
L2_PENALTY = 1.0


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _prior_log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def _residuals_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residual (negative gradient) and Hessian of the log loss for each row."""
    probabilities = logistic(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _leaf_score(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
    return residual_sum**2 / (hessian_sum + L2_PENALTY)


def _split_gains(residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    """Return the gain from splitting after each bin of the last axis. The last bin means no split (gain 0)."""
    left_residual = residuals.cumsum(axis=-1)
    left_hessian = hessians.cumsum(axis=-1)
    totals = left_residual[..., -1:], left_hessian[..., -1:]
    return (
        _leaf_score(left_residual, left_hessian)
        + _leaf_score(totals[0] - left_residual, totals[1] - left_hessian)
        - _leaf_score(*totals)
    )


class QuantileBins:
    """Up to `max_bins` roughly equal-frequency bins per feature, with edges midway between values."""

    def __init__(self, features: np.ndarray, max_bins: int):
        self.count = max_bins
        self.edges = []
        for values in np.sort(features, axis=0).T:
            split_indices = np.flatnonzero(values[1:] > values[:-1])
            if len(split_indices) >= max_bins:
                # Choosing the split nearest to each quantile gives a very frequent value its own bin.
                nearest = np.interp(
                    np.arange(1, max_bins) * len(values) / max_bins,
                    split_indices,
                    np.arange(len(split_indices)),
                )
                split_indices = split_indices[np.unique(nearest.round().astype(int))]
            self.edges.append((values[split_indices] + values[split_indices + 1]) / 2)

    def of(self, features: np.ndarray) -> np.ndarray:
        """Return bin indices with shape (features, samples). A value on an edge goes in the lower bin."""
        return np.stack(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features.T)
            ]
        )


def _fit_histogram_tree(
    residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a greedy tree over a histogram's axes and return the Newton step for each cell."""
    best_gain, best_split = 1e-9, None
    for axis in range(residuals.ndim if depth else 0):
        other_axes = tuple(other for other in range(residuals.ndim) if other != axis)
        gains = _split_gains(residuals.sum(other_axes), hessians.sum(other_axes))
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = ([gains.argmax() + 1], axis)
    if not best_split:
        return np.full(residuals.shape, residuals.sum() / (hessians.sum() + L2_PENALTY))
    children = zip(np.split(residuals, *best_split), np.split(hessians, *best_split))
    return np.concatenate(
        [_fit_histogram_tree(*child, depth - 1) for child in children], best_split[1]
    )


def _interaction_strength(residuals: np.ndarray, hessians: np.ndarray) -> float:
    """Score a feature pair by how well its best four-quadrant split fits the main-effect residuals."""

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        top_left = histogram.cumsum(axis=0).cumsum(axis=1)
        top, left = top_left[:, -1:], top_left[-1:]
        return np.stack(
            [
                top_left,
                top - top_left,
                left - top_left,
                top_left[-1, -1] - top - left + top_left,
            ]
        )

    return (
        _leaf_score(sum_quadrants(residuals), sum_quadrants(hessians)).sum(axis=0).max()
    )


class AdditiveModel:
    """A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker 2013).

    The log-odds are an intercept plus one entry from each lookup table in `tables`, keyed by one or two
    feature indices. Boosting cycles through the tables and adds a depth-2 tree to each. Main effects are
    fitted first; interaction pairs are then selected and boosted on their residuals.
    """

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        rounds: int = 40,
        pairs: int = 10,
        learning_rate: float = 0.08,
    ):
        self.bins = {1: QuantileBins(features, 128), 2: QuantileBins(features, 24)}
        self.intercept = _prior_log_odds(labels)
        self.tables: dict[tuple[int, ...], np.ndarray] = {}
        binned = self._bin(features)
        log_odds = np.full(len(labels), self.intercept)

        def boost(terms: Sequence[tuple[int, ...]]) -> None:
            cells = {term: self._cells(binned, term) for term in terms}
            for term in [*terms] * rounds:
                step = learning_rate * _fit_histogram_tree(
                    *self._histograms(
                        term, cells[term], _residuals_and_hessians(labels, log_odds)
                    ),
                    2
                )
                self.tables[term] = self.tables.get(term, 0) + step
                np.add(log_odds, step.take(cells[term]), out=log_odds)

        feature_indices = range(features.shape[1])
        boost([(feature_idx,) for feature_idx in feature_indices])
        gradient_stats = _residuals_and_hessians(labels, log_odds)
        strengths = {
            pair: _interaction_strength(
                *self._histograms(pair, self._cells(binned, pair), gradient_stats)
            )
            for pair in combinations(feature_indices, 2)
        }
        boost(sorted(strengths, key=strengths.get, reverse=True)[:pairs])

    def _bin(self, features: np.ndarray) -> dict[int, np.ndarray]:
        return {order: bins.of(features) for order, bins in self.bins.items()}

    def _shape(self, term: tuple[int, ...]) -> tuple[int, ...]:
        return (self.bins[len(term)].count,) * len(term)

    def _cells(
        self, binned: dict[int, np.ndarray], term: tuple[int, ...]
    ) -> np.ndarray:
        return np.ravel_multi_index(binned[len(term)][list(term)], self._shape(term))

    def _histograms(
        self,
        term: tuple[int, ...],
        cells: np.ndarray,
        gradient_stats: Sequence[np.ndarray],
    ) -> list[np.ndarray]:
        shape = self._shape(term)
        return [
            np.bincount(cells, values, np.prod(shape)).reshape(shape)
            for values in gradient_stats
        ]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each row of features."""
        binned = self._bin(features)
        return self.intercept + sum(
            table.take(self._cells(binned, term)) for term, table in self.tables.items()
        )


class BoostedTrees:
    """Gradient-boosted decision trees (Friedman 2001), stored as full binary trees with the root at index 1.

    Each tree is fitted to about `rows_per_tree` rows, importance-sampled by gradient and Hessian magnitude
    and weighted by inverse sampling probability to represent the full training set.
    """

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 90,
        depth: int = 6,
        learning_rate: float = 0.25,
        rows_per_tree: int = 6000,
    ):
        self.depth = depth
        self.intercept = _prior_log_odds(labels)
        self.trees = []
        bins = QuantileBins(features, 48)
        rng = np.random.default_rng(0)
        binned = np.ascontiguousarray(bins.of(features).T, np.uint8)
        edges = np.full((features.shape[1], bins.count), np.inf, features.dtype)
        for feature_idx, feature_edges in enumerate(bins.edges):
            edges[feature_idx, : len(feature_edges)] = feature_edges

        log_odds = np.full(len(labels), self.intercept)
        for _ in range(trees if len(labels) else 0):
            residuals, hessians = _residuals_and_hessians(labels, log_odds)
            importance = np.hypot(residuals, hessians) + 1e-9
            sample_probs = np.minimum(importance * rows_per_tree / importance.sum(), 1)
            is_sampled = rng.random(len(labels)) < sample_probs
            gradient_stats = (residuals / sample_probs)[is_sampled], (
                hessians / sample_probs
            )[is_sampled]
            split_features, split_bins, leaf_values = self._grow(
                binned[is_sampled], gradient_stats, bins.count
            )
            self.trees.append(
                (
                    split_features,
                    edges[split_features, split_bins],
                    learning_rate * leaf_values,
                )
            )
            log_odds += self._descend(features, *self.trees[-1])

    def _grow(
        self, binned: np.ndarray, gradient_stats: Sequence[np.ndarray], num_bins: int
    ) -> tuple[np.ndarray, ...]:
        """Fit one tree, returning each internal node's split feature and last left bin, and each leaf's Newton step."""
        num_rows, num_features = binned.shape
        split_features, split_bins = np.zeros((2, 1 << self.depth), np.intp)
        nodes, cells_in_node = (
            np.ones(num_rows, np.intp),
            binned + np.arange(num_features) * num_bins,
        )
        for level_start in 1 << np.arange(self.depth):
            cells = (
                cells_in_node
                + ((nodes - level_start) * num_features * num_bins)[:, None]
            ).ravel()
            histograms = (
                np.bincount(
                    cells,
                    np.repeat(values, num_features),
                    level_start * num_features * num_bins,
                )
                for values in gradient_stats
            )
            gains = _split_gains(
                *(
                    histogram.reshape(level_start, num_features, num_bins)
                    for histogram in histograms
                )
            )
            level = slice(level_start, 2 * level_start)
            split_features[level], split_bins[level] = np.divmod(
                gains.reshape(level_start, -1).argmax(axis=1), num_bins
            )
            nodes = 2 * nodes + (
                binned[np.arange(num_rows), split_features[nodes]] > split_bins[nodes]
            )
        residual_sums, hessian_sums = (
            np.bincount(nodes, values, 2 << self.depth) for values in gradient_stats
        )
        return split_features, split_bins, residual_sums / (hessian_sums + L2_PENALTY)

    def _descend(
        self,
        features: np.ndarray,
        split_features: np.ndarray,
        thresholds: np.ndarray,
        leaf_values: np.ndarray,
    ) -> np.ndarray:
        row_starts = np.arange(len(features)) * features.shape[1]
        nodes = np.ones(len(features), np.intp)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                features.take(row_starts + split_features.take(nodes))
                > thresholds.take(nodes)
            )
        return leaf_values.take(nodes)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each row of features."""
        tree_outputs = (self._descend(features, *tree) for tree in self.trees)
        return sum(tree_outputs, np.full(len(features), self.intercept))
