"""An R-tree over count vectors that finds candidate sets for a Jaccard similarity threshold query.

Each set is represented by a point holding its token count in each of a few groups. The overlap of two sets is at
most the sum of the element-wise minima of their points, and the upper corner of a bounding box bounds that sum for
all points inside (Zhang et al., "A Transformation-Based Framework for KNN Set Similarity Search", 2020).
"""

from fractions import Fraction

import numpy as np

FANOUT = 16


def meets_jaccard_threshold(threshold: Fraction, overlap, total_size):
    """Check whether two sets with ``overlap`` shared tokens and combined size ``total_size`` meet the threshold."""
    return overlap * threshold.denominator >= threshold.numerator * (
        total_size - overlap
    )


class CountTree:
    """A packed R-tree in which the children of node ``i`` start at index ``i * FANOUT`` of the level below."""

    def __init__(self, points: np.ndarray):
        self._order = _packing_order(points, np.arange(len(points)))
        corners = points[self._order]
        min_sizes = corners.sum(axis=1)
        self._levels = [(corners, min_sizes)]
        while len(corners) > FANOUT:
            starts = np.arange(0, len(corners), FANOUT)
            corners = np.maximum.reduceat(corners, starts)
            min_sizes = np.minimum.reduceat(min_sizes, starts)
            self._levels.insert(0, (corners, min_sizes))

    def search(self, point: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the indices of all points that are not pruned by the overlap upper bound."""
        nodes, size = np.zeros(1, int), point.sum()
        for corners, min_sizes in self._levels:
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(corners)]
            overlap = np.minimum(corners[nodes], point).sum(axis=1)
            nodes = nodes[
                meets_jaccard_threshold(
                    threshold, overlap, size + np.maximum(min_sizes[nodes], overlap)
                )
            ]
        return self._order[nodes]


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points by recursively bisecting them on the highest-variance dimension, at subtree boundaries."""
    if len(indices) <= FANOUT:
        return indices
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    split_dim = points[indices].var(axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_dim], kind="stable")]
    mid = -(-len(indices) // subtree_size) // 2 * subtree_size
    return np.concatenate(
        [_packing_order(points, indices[:mid]), _packing_order(points, indices[mid:])]
    )
