"""An array-backed vantage-point tree with batched nearest-neighbour search.

The node covering slots ``[low, high)`` stores its vantage point at ``low``, followed by the nearer half of the
remaining points and then the farther half. ``radii[low]`` is the split distance. Small ranges are leaves.
"""

import numpy as np

LEAF_POINTS = 128
NO_POINT = np.iinfo(np.int64).max
# Floating-point tolerance, so that rounding errors never prune a tied point.
_EPSILON = 1e-9


def build_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the tree and return the point index and radius of each slot."""
    order = np.arange(len(points))
    radii = np.zeros(len(points))
    stack = [(0, len(points))]
    while stack:
        low, high = stack.pop()
        if high - low <= LEAF_POINTS:
            continue
        node_points = points[order[low:high]]
        # Pick the point farthest from the centroid: a wider spread of distances improves pruning.
        vantage = _distances(node_points, node_points.mean(axis=0)).argmax()
        distances = _distances(node_points, node_points[vantage])
        distances[vantage] = -1
        ranking = np.argsort(distances, kind="stable")
        middle = _midpoint(low, high)
        order[low:high], radii[low] = (
            order[low:high][ranking],
            distances[ranking[middle - low]],
        )
        stack += [(low + 1, middle), (middle, high)]
    return order, radii


class TreeSearch:
    """A k-nearest-neighbour search over one tree that breaks ties by smaller id and excludes the query's own id.

    By the triangle inequality, a query's distance to a node's boundary is a lower bound for every point on the
    other side. That side is pruned once ``relaxation`` times this bound exceeds the k-th best distance, so each
    returned distance is within that factor of the true distance at the same rank. A factor of 1 is exact.
    """

    def __init__(
        self,
        ids: np.ndarray,
        points: np.ndarray,
        radii: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._ids = ids
        self._points = points
        self._radii = radii
        self._k, self._relaxation = k, relaxation
        self.comparisons = 0

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and distances, one row per query, nearest first and padded with ``NO_POINT`` and infinity."""
        self._query_ids, self._queries = query_ids, queries
        self._best_ids = np.full((len(queries), self._k), NO_POINT)
        self._best = np.full((len(queries), self._k), np.inf)
        self._visit(0, len(self._points), np.arange(len(queries)))
        return self._best_ids, self._best

    def _visit(self, low: int, high: int, query_rows: np.ndarray) -> None:
        if not len(query_rows):
            return
        if high - low <= LEAF_POINTS:
            self._scan(low, high, query_rows)
            return
        self._scan(low, low + 1, query_rows)
        middle = _midpoint(low, high)
        margin = (
            _distances(self._queries[query_rows], self._points[low]) - self._radii[low]
        )
        bound = self._relaxation * (
            np.abs(margin) - _EPSILON * (np.abs(margin) + self._radii[low])
        )
        is_inside = margin < 0
        # Search each query's own side first to tighten its k-th distance before trying to prune the other side.
        self._visit(low + 1, middle, query_rows[is_inside])
        self._visit(
            middle, high, query_rows[~is_inside | (bound <= self._best[query_rows, -1])]
        )
        self._visit(
            low + 1,
            middle,
            query_rows[~is_inside & (bound <= self._best[query_rows, -1])],
        )

    def _scan(self, low: int, high: int, query_rows: np.ndarray) -> None:
        """Prefilter a range with a matrix product, then update the top k with the candidates' exact distances."""
        points = self._points[low:high]
        ids = self._ids[low:high]
        queries = self._queries[query_rows]
        self.comparisons += len(queries) * len(points)
        squared_norms = np.square(queries).sum(axis=1)[:, None] + np.square(points).sum(
            axis=1
        )
        is_candidate = squared_norms * (
            1 - _EPSILON
        ) - 2 * queries @ points.T <= np.square(self._best[query_rows, -1:])
        is_candidate &= self._query_ids[query_rows, None] != ids
        has_candidates = is_candidate.any(axis=1)
        query_rows = query_rows[has_candidates]
        queries = queries[has_candidates]
        is_candidate = is_candidate[has_candidates]
        rows, columns = np.nonzero(is_candidate)
        exact_distances = np.full(is_candidate.shape, np.inf)
        for start in range(0, len(rows), len(self._points)):
            chunk_rows = rows[start : start + len(self._points)]
            chunk_columns = columns[start : start + len(self._points)]
            exact_distances[chunk_rows, chunk_columns] = _distances(
                queries[chunk_rows], points[chunk_columns]
            )
        distances = np.hstack((self._best[query_rows], exact_distances))
        candidate_ids = np.hstack(
            (self._best_ids[query_rows], np.where(is_candidate, ids, NO_POINT))
        )
        top_k = np.lexsort((candidate_ids, distances))[:, : self._k]
        self._best[query_rows] = np.take_along_axis(distances, top_k, axis=1)
        self._best_ids[query_rows] = np.take_along_axis(candidate_ids, top_k, axis=1)


def _midpoint(low: int, high: int) -> int:
    return (low + 1 + high) // 2


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - others).sum(axis=1))
