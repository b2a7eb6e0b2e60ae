"""A generalised additive model with pairwise interactions (Lou et al., 2013).

The log-odds are a sum of lookup tables: one per feature and one per selected feature pair. Cyclic gradient boosting
updates each table in turn with a shallow tree fitted on a histogram of the current gradients.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

from tillwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

_N_BINS = 64
# Number of adjacent bins merged along each axis of a pairwise table.
_PAIR_COARSENING = 4
_TREE_DEPTH = 2
_L2_PENALTY = 1.0


class Term(NamedTuple):
    """A lookup table of log-odds, with one axis per feature."""

    features: tuple[int, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, *features: int) -> "Term":
        """Create a zero-initialised term for the given features."""
        return cls(
            features,
            np.zeros(
                _N_BINS if len(features) == 1 else (_N_BINS // _PAIR_COARSENING,) * 2
            ),
        )

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        return np.ravel_multi_index(
            bins[list(self.features)] // (_N_BINS // len(self.table)), self.table.shape
        )


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model, consisting of per-feature bin edges, an intercept and additive terms."""

    edges: np.ndarray
    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_cycles: int = 40,
        n_pairs: int = 6,
        learning_rate: float = 0.1,
    ) -> "AdditiveModel":
        """Fit a binary classifier on a feature matrix and 0/1 labels. With no samples, it always predicts 0.5."""
        quantiles = np.arange(1, _N_BINS) / _N_BINS
        if not len(labels):
            return cls(np.zeros((features.shape[1], len(quantiles))), 0.0, [])
        edges = np.quantile(features, quantiles, axis=0).T
        bins = _bin_features(edges, features)
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        log_odds = np.full(len(labels), intercept)

        main_effects = [Term.blank(feature) for feature in range(len(bins))]
        _boost(main_effects, bins, labels, log_odds, n_cycles, learning_rate)
        derivatives = _gradients_and_hessians(labels, log_odds)
        interactions = [Term.blank(*pair) for pair in combinations(range(len(bins)), 2)]
        interactions.sort(
            key=lambda term: -_interaction_gain(
                _build_histogram(term, term.cells(bins), derivatives)
            )
        )
        _boost(interactions[:n_pairs], bins, labels, log_odds, n_cycles, learning_rate)
        return cls(edges, intercept, main_effects + interactions[:n_pairs])

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        bins = _bin_features(self.edges, features)
        log_odds = np.full(len(features), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(bins)]
        return _sigmoid(log_odds)

    def to_document(self) -> dict:
        """Serialise the model to a JSON-compatible dict."""
        terms = [[list(term.features), term.table.tolist()] for term in self.terms]
        return {
            "edges": self.edges.tolist(),
            "intercept": self.intercept,
            "terms": terms,
        }

    @classmethod
    def from_document(cls, document: dict) -> "AdditiveModel":
        """Deserialise a model from the output of :meth:`to_document`."""
        terms = [
            Term(tuple(features), np.array(table))
            for features, table in document["terms"]
        ]
        return cls(np.array(document["edges"]), document["intercept"], terms)


def _bin_features(edges: np.ndarray, features: np.ndarray) -> np.ndarray:
    return np.stack(
        [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(edges, features.T)
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-sample gradient and negated Hessian of the log-likelihood."""
    probability = _sigmoid(log_odds)
    return labels - probability, probability * (1 - probability)


def _build_histogram(
    term: Term, cells: np.ndarray, derivatives: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Sum the gradients and Hessians per table cell and stack the two histograms along axis 0."""
    return np.stack(
        [
            np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
            for weights in derivatives
        ]
    )


def _boost(
    terms: list[Term],
    bins: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    n_cycles: int,
    learning_rate: float,
) -> None:
    """Run cyclic boosting, updating the terms' tables and ``log_odds`` in place."""
    cells_per_term = [term.cells(bins) for term in terms]
    for _ in range(n_cycles):
        for term, cells in zip(terms, cells_per_term):
            sums = _build_histogram(
                term, cells, _gradients_and_hessians(labels, log_odds)
            )
            step = learning_rate * (
                _fit_tree(sums, _TREE_DEPTH)
                if term.table.ndim == 1
                else _fit_interaction_tree(sums)
            )
            term.table[...] += step
            log_odds += step.ravel()[cells]


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _fit_tree(sums: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy regression tree on one feature and return the leaf value for each bin."""
    total = sums.sum(axis=1, keepdims=True)
    if depth == 0 or sums.shape[1] == 1:
        return np.full(sums.shape[1], total[0, 0] / (total[1, 0] + _L2_PENALTY))
    left = sums.cumsum(axis=1)[:, :-1]
    split = 1 + np.argmax(_gain(left) + _gain(total - left))
    return np.concatenate(
        [_fit_tree(sums[:, :split], depth - 1), _fit_tree(sums[:, split:], depth - 1)]
    )


def _quadrant_sums(sums: np.ndarray) -> list[np.ndarray]:
    """Return the four quadrant sums for every combination of split points on two features."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return [top_left, top - top_left, left - top_left, total - top - left + top_left]


def _interaction_gain(sums: np.ndarray) -> float:
    return sum(map(_gain, _quadrant_sums(sums))).max()


def _fit_interaction_tree(sums: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return the leaf value for each cell."""
    quadrants = _quadrant_sums(sums)
    gains = sum(map(_gain, quadrants))
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    leaves = np.array(
        [
            quadrant[0, row, column] / (quadrant[1, row, column] + _L2_PENALTY)
            for quadrant in quadrants
        ]
    )
    rows, columns = np.indices(gains.shape)
    return leaves[2 * (rows > row) + (columns > column)]
