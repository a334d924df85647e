"""A generalised additive model with pairwise interactions, for binary classification.

A row's log-odds are an intercept plus one lookup table entry per feature and per selected feature pair.
The tables are fitted by cyclic boosting: each in turn receives a small update from a shallow tree
fitted on its own bins only (Lou, Caruana, Gehrke and Hooker, KDD 2013).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_BINS_BY_FEATURE_COUNT = {1: 256, 2: 32}
_TREE_DEPTH = 2
# Added to each leaf's Hessian to shrink the updates of leaves with few rows.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds with one axis per feature; `cuts` holds the bin edges of each axis."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return the flat table index for each row of a feature matrix."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(rows))
        return _logistic(log_odds)


def fit_additive_model(
    rows: np.ndarray,
    labels: np.ndarray,
    max_interactions: int = 8,
    num_rounds: int = 50,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Boost a main effect per feature, then up to `max_interactions` feature pairs that best explain the residuals.

    With no training rows, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)
    features = range(rows.shape[1])
    bin_edges = {
        count: [_compute_bin_edges(column, num_bins) for column in rows.T]
        for count, num_bins in _BINS_BY_FEATURE_COUNT.items()
    }

    def init_term(*term_features: int) -> Term:
        term_edges = tuple(
            bin_edges[len(term_features)][feature] for feature in term_features
        )
        return Term(
            term_features,
            term_edges,
            np.zeros([len(edges) + 1 for edges in term_edges]),
        )

    def estimate_gain(term: Term) -> float:
        gradient, hessian = _build_gradient_histograms(
            term, term.cells(rows), labels, log_odds
        )
        return float((_fit_tree(gradient, hessian, _TREE_DEPTH) * gradient).sum())

    def boost(terms: Sequence[Term]) -> None:
        terms_with_cells = [(term, term.cells(rows)) for term in terms]
        for term, cells in terms_with_cells * num_rounds:
            update = learning_rate * _fit_tree(
                *_build_gradient_histograms(term, cells, labels, log_odds), _TREE_DEPTH
            )
            term.table[...] += update
            log_odds[...] += update.take(cells)

    main_effects = [init_term(feature) for feature in features]
    boost(main_effects)
    interactions = sorted(
        (init_term(*pair) for pair in combinations(features, 2)),
        key=estimate_gain,
        reverse=True,
    )[:max_interactions]
    boost(interactions)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute roughly equal-frequency bin edges, each midway between two adjacent distinct values."""
    unique_values = np.unique(values)
    quantiles = np.sort(values)[np.arange(1, num_bins) * len(values) // num_bins]
    lower_indices = np.unique(
        np.searchsorted(unique_values, quantiles).clip(
            max=max(len(unique_values) - 2, 0)
        )
    )
    return (
        unique_values[lower_indices]
        + unique_values.take(lower_indices + 1, mode="clip")
    ) / 2


def _build_gradient_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the gradient and negated Hessian of the log-likelihood for each cell of a term."""
    probabilities = _logistic(log_odds)
    weights = labels - probabilities, probabilities * (1 - probabilities)
    return [
        np.bincount(cells, weight, term.table.size).reshape(term.table.shape)
        for weight in weights
    ]


def _fit_tree(gradient: np.ndarray, hessian: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree over a grid of cells and return the Newton step of each cell's leaf.

    A pure interaction shows no gain on either feature alone, so the first split is scored by looking ahead to quadrants.
    """
    best_split = None
    best_gain = _compute_gain(gradient.sum(), hessian.sum())
    for axis in range(gradient.ndim if depth else 0):
        grids = [
            np.moveaxis(grid, axis, 0).reshape(grid.shape[axis], -1)
            for grid in (gradient, hessian)
        ]
        grids = (
            grids if depth > 1 else [grid.sum(axis=1, keepdims=True) for grid in grids]
        )
        gains = (
            _compute_gain(*map(_compute_quadrant_sums, grids))
            .sum(axis=0)
            .max(axis=1)[:-1]
        )
        if gains.max(initial=0) > best_gain:
            best_split = ([gains.argmax() + 1], axis)
            best_gain = gains.max()
    if best_split is None:
        return np.full(gradient.shape, gradient.sum() / (hessian.sum() + _L2_PENALTY))
    children = zip(np.split(gradient, *best_split), np.split(hessian, *best_split))
    return np.concatenate(
        [_fit_tree(*child, depth - 1) for child in children], axis=best_split[1]
    )


def _compute_quadrant_sums(grid: np.ndarray) -> np.ndarray:
    """Compute the four quadrant sums for every (row, column) split point of a grid."""
    prefix_sums = grid.cumsum(axis=0).cumsum(axis=1)
    top, left = prefix_sums[:, -1:], prefix_sums[-1:]
    return np.array(
        [
            prefix_sums,
            top - prefix_sums,
            left - prefix_sums,
            prefix_sums[-1, -1] - top - left + prefix_sums,
        ]
    )


def _compute_gain(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient**2 / (hessian + _L2_PENALTY)
