"""Exact maximum inner product search over sparse vectors of non-negative integers.

Each ball tree node has a centre c and a radius r that covers every vector in its subtree, so
q.c + |q| r is an upper bound on their scores for a query q. The search is best-first by that bound
and stops once it falls below the current top-k threshold. See Ram and Gray, "Maximum inner-product
search using cone trees" (KDD 2012).

Sparsity tightens the bound in two ways. Dimensions that are zero throughout a subtree are excluded
from |q|, and each node also stores an L-infinity radius, which is multiplied by the L1 norm of q.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush, heappushpop

import numpy as np

from lendlake.llm.arrays import Ragged, concat_ranges

# Bounds use only sums, products and roots of non-negative doubles, so there is no cancellation and
# the relative error is at most 2**-52 per term. This margin covers four billion terms.
_ROUND_UP = 1 + 2**-20


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors stored as dimension indices and positive values. No vector may be empty."""

    dimensions: Ragged
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.dimensions)

    def take(self, rows: np.ndarray) -> "SparseVectors":
        lengths = self.dimensions.lengths[rows]
        indices = concat_ranges(self.dimensions.bounds[rows], lengths)
        dimensions = Ragged.of_lengths(self.dimensions.values[indices], lengths)
        return SparseVectors(dimensions, self.values[indices])

    def dense(self, row: int, width: int) -> np.ndarray:
        vector = np.zeros(width, np.int64)
        vector[self.dimensions[row]] = Ragged(self.values, self.dimensions.bounds)[row]
        return vector

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Return each vector's inner product with a dense vector. Exact for integer input."""
        return self._sums(self.values * dense[self.dimensions.values])

    def squared_distances(self, dense: np.ndarray) -> np.ndarray:
        """Return each vector's exact squared Euclidean distance to a dense vector."""
        sparse_terms = self.values * (self.values - 2 * dense[self.dimensions.values])
        return self._sums(sparse_terms) + dense @ dense

    def _sums(self, entries: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entries, self.dimensions.bounds[:-1])


class TopKScores:
    """A bounded heap of the top-k positive scores. Ties are broken by the smaller id."""

    def __init__(self, size: int):
        self._size = size
        self._worst_first: list[tuple[int, int]] = []
        # Minimum score required to enter the top k.
        self.needed = 1

    def __iter__(self) -> Iterator[tuple[int, int]]:
        return (
            (score, -neg_id)
            for score, neg_id in sorted(self._worst_first, reverse=True)
        )

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        for i in np.flatnonzero(scores >= self.needed).tolist():
            push = heappush if len(self._worst_first) < self._size else heappushpop
            push(self._worst_first, (int(scores[i]), -int(ids[i])))
        if len(self._worst_first) == self._size:
            self.needed = self._worst_first[0][0]


class BallTree:
    """A ball tree over one or more vectors of ``width`` dimensions. The root is node 0."""

    def __init__(
        self, vectors: SparseVectors, ids: np.ndarray, width: int, leaf_size: int
    ):
        self._width = width
        self._first_child: dict[int, int] = {}
        self._leaves: dict[int, tuple[SparseVectors, np.ndarray]] = {}
        node_rows = [np.arange(len(vectors))]
        supports = []
        centres = []
        radii = []
        for node, rows in enumerate(node_rows):
            subset = vectors.take(rows)
            centre, support, linf_radius = _compute_bounding_ball(subset, width)
            distances = subset.squared_distances(centre)
            supports.append(support)
            centres.append(centre[support])
            radii.append((np.sqrt(distances.max()), linf_radius))
            if len(rows) <= leaf_size:
                self._leaves[node] = subset, ids[rows]
            else:
                self._first_child[node] = len(node_rows)
                node_rows += (
                    rows[group]
                    for group in _split_vectors(subset, distances.argmax(), width)
                )

        # Store the centres in an inverted index so a query reads only its non-zero dimensions.
        self._radii = np.array(radii).T
        node_dims = Ragged.of_lengths(
            np.concatenate(supports), list(map(len, supports))
        )
        order = np.argsort(node_dims.values, kind="stable")
        counts = np.bincount(node_dims.values, minlength=width)
        self._holders = Ragged.of_lengths(node_dims.rows[order], counts)
        self._centres = np.concatenate(centres)[order]

    def bounds(self, dimensions: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return an upper bound on the query's score within each node's subtree."""
        starts = self._holders.bounds[dimensions]
        counts = self._holders.bounds[dimensions + 1] - starts
        indices = concat_ranges(starts, counts)
        entry_weights = np.repeat(weights.astype(np.float64), counts)
        centre_scores, squared_norms, l1_norms = (
            np.bincount(self._holders.values[indices], terms, self._radii.shape[1])
            for terms in (
                entry_weights * self._centres[indices],
                entry_weights**2,
                entry_weights,
            )
        )
        slack = np.minimum(
            np.sqrt(squared_norms) * self._radii[0], l1_norms * self._radii[1]
        )
        return (centre_scores + slack) * _ROUND_UP

    def search(
        self, dimensions: np.ndarray, weights: np.ndarray, top_k: TopKScores
    ) -> int:
        """Update ``top_k`` by branch-and-bound search and return the number of vectors scored."""
        bounds = self.bounds(dimensions, weights).tolist()
        query = np.zeros(self._width, np.int64)
        query[dimensions] = weights
        frontier, n_scored = [(-bounds[0], 0)], 0
        while frontier and -frontier[0][0] >= top_k.needed:
            _, node = heappop(frontier)
            if left_child := self._first_child.get(node):
                heappush(frontier, (-bounds[left_child], left_child))
                heappush(frontier, (-bounds[left_child + 1], left_child + 1))
            else:
                vectors, ids = self._leaves[node]
                top_k.offer(vectors.dot(query), ids)
                n_scored += len(ids)
        return n_scored


def _compute_bounding_ball(
    vectors: SparseVectors, width: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the integer-truncated centroid, the dimensions in use and the L-infinity radius."""
    dimensions = vectors.dimensions.values
    nonzero_counts = np.bincount(dimensions, minlength=width)
    centre = (np.bincount(dimensions, vectors.values, width) / len(vectors)).astype(
        np.int64
    )
    implicit_zero_radius = centre[nonzero_counts < len(vectors)].max(initial=0)
    linf_radius = np.abs(vectors.values - centre[dimensions]).max(
        initial=implicit_zero_radius
    )
    return centre, np.flatnonzero(nonzero_counts), linf_radius


def _split_vectors(
    vectors: SparseVectors, pivot_row: int, width: int
) -> list[np.ndarray]:
    """Split the row indices into two separated groups, each with at least a quarter of the rows.

    Vectors are projected onto the axis between two distant vectors and split at the widest gap.
    The split is then refined using the axis between the two groups' centroids.
    """
    pivot = vectors.dense(pivot_row, width)
    axis = vectors.dense(vectors.squared_distances(pivot).argmax(), width) - pivot
    left, right = _split_at_widest_gap(vectors.dot(axis))
    weights = np.full(len(vectors), 1 / len(right))
    weights[left] = -1 / len(left)
    entries = vectors.values * np.repeat(weights, vectors.dimensions.lengths)
    return _split_at_widest_gap(
        vectors.dot(np.bincount(vectors.dimensions.values, entries, width))
    )


def _split_at_widest_gap(projections: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(projections, kind="stable")
    min_size = -(-len(projections) // 4)
    gaps = np.diff(projections[order])[min_size - 1 : len(projections) - min_size]
    return np.split(order, [min_size + gaps.argmax()])
