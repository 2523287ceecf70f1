"""An R-tree over count vectors, used to prune candidates in set similarity search.

Within a token group, two sets share at most the smaller of their two counts, so the sum of the
element-wise minima is an upper bound on their overlap (after Zhang et al., "A transformation-based
framework for KNN set similarity search", 2020). The upper corner of a bounding box gives such a
bound for every point inside it.
"""

from math import isqrt

import numpy as np

from stallwatch.llm.shingles import Similarity

FANOUT = 16


class CountTree:
    """A bulk-loaded R-tree: points are sorted into slabs by set size, then along the widest axis.

    Each level stores the upper corner and the minimum and maximum set size of each node. The
    children of node i are the `FANOUT` nodes starting at index `i * FANOUT` on the next level.
    """

    def __init__(self, points: np.ndarray):
        sizes = points.sum(axis=1, dtype=np.int64)
        slabs = np.argsort(np.argsort(sizes)) // (
            FANOUT * max(isqrt(len(points) // FANOUT), 1)
        )
        self.order = np.lexsort((points[:, np.ptp(points, axis=0).argmax()], slabs))
        self.levels = [(points[self.order], sizes[self.order], sizes[self.order])]
        while len(self.levels[0][0]) > FANOUT:
            corners, min_sizes, max_sizes = self.levels[0]
            child_starts = np.arange(0, len(corners), FANOUT)
            parents = (
                np.maximum.reduceat(corners, child_starts),
                np.minimum.reduceat(min_sizes, child_starts),
                np.maximum.reduceat(max_sizes, child_starts),
            )
            self.levels.insert(0, parents)

    def search(
        self, query: np.ndarray, similarity: Similarity, mask: np.ndarray
    ) -> np.ndarray:
        """Return indices of points in `mask` whose bound allows a match; no false negatives."""
        size = int(query.sum())
        nodes = np.zeros(1, np.int64)
        for level in self.levels:
            corners, min_sizes, max_sizes = level
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(corners)]
            if level is self.levels[-1]:
                nodes = nodes[mask[self.order[nodes]]]
            bound = np.minimum(corners[nodes], query).sum(axis=1, dtype=np.uint32)
            nodes = nodes[
                similarity.links(
                    np.minimum(bound, max_sizes[nodes]), size, min_sizes[nodes]
                )
            ]
        return self.order[nodes]
