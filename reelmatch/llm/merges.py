"""Applies byte-pair encoding (BPE) merges with a segment tree over the ranks of adjacent pairs.

Leaf `i` stores `rank * width + i` for the pair starting at symbol `i`, and each internal node stores
the minimum of its children, so the root identifies the leftmost pair with the lowest rank. A merge
updates three leaves, each in logarithmic time. Merging stops when no mergeable pair remains.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from reelmatch.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

# Short pieces are merged in vectorised batches of this many symbols; long ones are too rare to benefit.
VECTORIZED_BATCH_SYMBOLS = 2**17
MAX_VECTORIZED_WIDTH = 256

GAP = -1


class MergeTable:
    """BPE merge rules, built from (left, right, merged) id tuples with the highest priority first."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index((left << 32) | right)
        self._no_rank = len(merges)

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge `symbols` within each piece, as delimited by `lengths`, and return the new symbols and lengths."""
        symbols = symbols.astype(np.int64)
        starts = lengths_to_offsets(lengths)[:-1]
        widths = 2 ** np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths[lengths > 1]).tolist():
            bucket_indices = np.flatnonzero(widths == width)
            batch_size = max(1, VECTORIZED_BATCH_SYMBOLS // width)
            for batch_indices in np.split(
                bucket_indices, range(batch_size, len(bucket_indices), batch_size)
            ):
                positions = concat_ranges(starts[batch_indices], lengths[batch_indices])
                is_valid = np.arange(width) < lengths[batch_indices, None]
                rows = np.full(is_valid.shape, GAP)
                rows[is_valid] = symbols[positions]
                if width <= MAX_VECTORIZED_WIDTH:
                    self._merge_side_by_side(rows)
                else:
                    rows[:] = [self._merge_one(row) for row in rows]
                symbols[positions] = rows[is_valid]
        keep_mask = symbols != GAP
        return symbols[keep_mask], np.bincount(
            lengths_to_parent_indices(lengths)[keep_mask], minlength=len(lengths)
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(((left << 32) | right).ravel())
        return np.where(ranks < 0, self._no_rank, ranks).reshape(left.shape)

    def _trees(self, rows: np.ndarray) -> np.ndarray:
        """Build a segment tree per row, rooted at index 1. Rows end in `GAP` and are treated as circular."""
        width = rows.shape[1]
        trees = np.empty((len(rows), 2 * width), np.int64)
        trees[:, width:] = self._ranks(
            rows, np.roll(rows, -1, axis=1)
        ) * width + np.arange(width)
        while width := width // 2:
            children = trees[:, 2 * width : 4 * width]
            trees[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        return trees

    def _merge_side_by_side(self, rows: np.ndarray) -> None:
        """Merge `rows` in place. Each vectorised iteration applies one merge to every unfinished row."""
        width = rows.shape[1]
        symbols = rows.reshape(-1)
        trees = self._trees(rows).reshape(-1)
        next_pos, prev_pos = (
            np.tile(np.roll(np.arange(width), shift), len(rows)) for shift in (-1, 1)
        )

        def update_leaves(
            tree_offsets: np.ndarray, leaf: np.ndarray, rank: np.ndarray | int
        ) -> None:
            node = width + leaf
            min_value = rank * width + leaf
            trees[tree_offsets + node] = min_value
            for _ in range(width.bit_length() - 1):
                min_value = np.minimum(min_value, trees[tree_offsets + (node ^ 1)])
                node >>= 1
                trees[tree_offsets + node] = min_value

        offsets = np.arange(len(rows)) * width
        while len(offsets := offsets[trees[2 * offsets + 1] < self._no_rank * width]):
            rank, left = np.divmod(trees[2 * offsets + 1], width)
            before = prev_pos[offsets + left]
            right = next_pos[offsets + left]
            after = next_pos[offsets + right]
            merged = self._merged[rank]
            symbols[offsets + left], symbols[offsets + right] = merged, GAP
            next_pos[offsets + left], prev_pos[offsets + after] = after, left
            update_leaves(2 * offsets, right, self._no_rank)
            update_leaves(
                2 * offsets, before, self._ranks(symbols[offsets + before], merged)
            )
            update_leaves(
                2 * offsets, left, self._ranks(merged, symbols[offsets + after])
            )

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_one(self, row: np.ndarray) -> list[int]:
        """Merge a single long row with scalar operations, avoiding NumPy call overhead on every merge."""
        width = len(row)
        pair_to_rank = self._rank_of
        no_rank = self._no_rank
        symbols = row.tolist()
        tree = memoryview(self._trees(row[None])[0])
        next_pos, prev_pos = (
            memoryview(np.roll(np.arange(width), shift)) for shift in (-1, 1)
        )

        def update_leaf(leaf: int, rank: int) -> None:
            node = width + leaf
            min_value = rank * width + leaf
            while node and tree[node] != min_value:
                tree[node] = min_value
                min_value = min(min_value, tree[node ^ 1])
                node >>= 1

        while tree[1] < no_rank * width:
            rank, left = divmod(tree[1], width)
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[right]
            merged = int(self._merged[rank])
            symbols[left], symbols[right] = merged, GAP
            next_pos[left], prev_pos[after] = after, left
            update_leaf(right, no_rank)
            update_leaf(
                before, pair_to_rank.get((symbols[before] << 32) | merged, no_rank)
            )
            update_leaf(
                left, pair_to_rank.get((merged << 32) | symbols[after], no_rank)
            )
        return symbols
