"""A vantage-point tree for batched maximum inner product search.

The inner product is not a distance metric, but adding one coordinate can give all vectors the same norm,
and on that sphere a larger inner product means a smaller distance (Bachrach et al., 2014).
"""

from dataclasses import dataclass

import numpy as np

from reelmatch.llm.arrays import concat_ranges, runs

LEAF_ROWS = 256

# Rounding tolerances for distances on the unit sphere and for inner products relative to their bound.
_DISTANCE_TOLERANCE = 1e-6
_PRODUCT_TOLERANCE = 1e-11


@dataclass(frozen=True)
class _Shell:
    """The rows within a distance range of a vantage point. `child` is a node or a leaf index."""

    nearest: float
    farthest: float
    child: "_Node | int"


@dataclass(frozen=True)
class _Node:
    vantage: np.ndarray
    inner: _Shell
    outer: _Shell


class VantageTree:
    """An index of non-zero `vectors`, keyed by unique `ids`."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS
    ):
        self.ids = ids
        self.vectors = vectors
        self.leaves = []
        norms = np.hypot.reduce(np.abs(vectors), axis=1)
        self.radius = norms.max()
        augmented = np.column_stack(
            [vectors / self.radius, np.sqrt(1 - (norms / self.radius) ** 2)]
        )
        self.root = self._build(augmented, np.argsort(ids), leaf_rows)

    def _build(
        self, augmented: np.ndarray, rows: np.ndarray, leaf_rows: int
    ) -> _Node | int:
        """Recursively halve `rows` by distance from the last row, the farthest from the parent's vantage point.

        The split is by rank, so duplicate vectors cannot unbalance the tree.
        """
        if len(rows) <= leaf_rows:
            self.leaves.append(rows)
            return len(self.leaves) - 1
        vantage = augmented[rows[-1]]
        distances = np.linalg.norm(augmented[rows] - vantage, axis=1)
        inner, outer = (
            _Shell(
                distances[half[0]],
                distances[half[-1]],
                self._build(augmented, rows[half], leaf_rows),
            )
            for half in np.array_split(np.argsort(distances, kind="stable"), 2)
        )
        return _Node(vantage[:-1].copy(), inner, outer)


class KnnSearch:
    """Finds the top `k` rows of `tree` by inner product for each query, excluding the query's own id.

    A shell is pruned if the triangle inequality puts it more than `1 / factor` times as far away
    as the current k-th best row. With a `factor` of 1, no better row is pruned and the search is exact.
    """

    def __init__(
        self,
        tree: VantageTree,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        factor: float,
    ):
        self._tree = tree
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._factor = factor
        self._norms = np.hypot.reduce(np.abs(vectors), axis=1)
        self._first_leaf = np.full(len(ids), -1)
        self._scores = np.full((len(ids), k), -np.inf)
        self._found = np.zeros((len(ids), k), np.int64)
        self.comparisons = 0
        self._descend(tree.root, np.arange(len(ids)))
        self._backtrack(tree.root, np.arange(len(ids)))

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, neighbour id and inner product of every match."""
        query, rank = np.nonzero(self._scores > -np.inf)
        return self._ids[query], self._found[query, rank], self._scores[query, rank]

    def _descend(self, node: _Node | int, queries: np.ndarray) -> None:
        """Route each query to its leaf and scan it, so that pruning starts with a good bound."""
        if isinstance(node, int):
            self._first_leaf[queries] = node
            self._scan(node, queries)
        elif len(queries):
            is_inside = self._distances(node, queries) <= node.inner.farthest
            self._descend(node.inner.child, queries[is_inside])
            self._descend(node.outer.child, queries[~is_inside])

    def _backtrack(self, node: _Node | int, queries: np.ndarray) -> None:
        if isinstance(node, int):
            self._scan(node, queries[self._first_leaf[queries] != node])
        elif len(queries):
            distances = self._distances(node, queries)
            for shell in (node.inner, node.outer):
                lower_bound = (
                    np.maximum(shell.nearest - distances, distances - shell.farthest)
                    - _DISTANCE_TOLERANCE
                )
                kth_dist = _cosine_to_euclidean(
                    self._scores[queries, -1] / self._norms[queries] / self._tree.radius
                )
                self._backtrack(
                    shell.child, queries[self._factor * lower_bound <= kth_dist]
                )

    def _distances(self, node: _Node, queries: np.ndarray) -> np.ndarray:
        return _cosine_to_euclidean(
            self._vectors[queries] @ node.vantage / self._norms[queries]
        )

    def _scan(self, leaf: int, queries: np.ndarray) -> None:
        """Compare `queries` with all rows of a leaf.

        Rounding in a matrix product varies by position, so the product is only used to select candidates.
        Their scores are then summed in coordinate order, so identical vectors tie exactly.
        """
        rows = self._tree.leaves[leaf]
        ids = self._tree.ids[rows]
        vectors = self._tree.vectors[rows]
        query_vectors = self._vectors[queries]
        self.comparisons += len(queries) * len(rows)
        thresholds = (
            self._scores[queries, -1]
            - _PRODUCT_TOLERANCE * self._norms[queries] * self._tree.radius
        )
        query, row = np.nonzero(
            (query_vectors @ vectors.T >= thresholds[:, None])
            & (self._ids[queries, None] != ids)
        )
        scores = np.zeros(len(query))
        for left, right in zip(query_vectors.T, vectors.T):
            scores += left[query] * right[row]
        self._offer(queries[query], ids[row], scores)

    def _offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated = np.unique(queries)
        queries = np.concatenate([np.repeat(updated, self._k), queries])
        ids = np.concatenate([self._found[updated].ravel(), ids])
        scores = np.concatenate([self._scores[updated].ravel(), scores])
        order = np.lexsort([ids, -scores, queries])
        top_k = order[
            concat_ranges(runs(queries[order])[0], np.full(len(updated), self._k))
        ].reshape(-1, self._k)
        self._found[updated], self._scores[updated] = ids[top_k], scores[top_k]


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
