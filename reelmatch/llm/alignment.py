"""Banded edit distance (Ukkonen, 1985)."""

from collections.abc import Sequence

import numpy as np

from reelmatch.llm.arrays import lengths_to_offsets, concat_ranges

MAX_COMPARISONS_PER_BATCH = 2**16

_UNREACHED = -(2**40)


def banded_distances(
    lefts: Sequence[np.ndarray], rights: Sequence[np.ndarray], limits: np.ndarray
) -> np.ndarray:
    """Return the Levenshtein distance for each pair of non-negative id sequences, or -1 if it exceeds its limit.

    An alignment within the limit stays inside a band of `limit + 1` diagonals. For each edit count,
    only the furthest row reached on each diagonal is stored, so the cost scales with the actual
    distance. The bands of all pairs are concatenated and updated in one vectorized step.
    """
    left, left_starts, left_lengths = _concat_with_sentinel(lefts, -1)
    right, right_starts, right_lengths = _concat_with_sentinel(rights, -2)
    end_diagonals = right_lengths - left_lengths
    band_radii = np.maximum(limits, 0) + 1
    band_centers = lengths_to_offsets(2 * band_radii + 1)[:-1] + band_radii
    furthest_rows = np.full((2 * band_radii + 1).sum(), _UNREACHED)
    furthest_rows[band_centers] = -1

    distances = np.full(len(limits), -1)
    active_pairs = np.flatnonzero(np.abs(end_diagonals) <= limits)
    edits = 0
    while len(active_pairs):
        end_diagonal = end_diagonals[active_pairs]
        remaining_edits = limits[active_pairs] - edits
        lower = np.maximum(
            end_diagonal - remaining_edits,
            -np.minimum(edits, left_lengths[active_pairs]),
        )
        upper = np.minimum(
            end_diagonal + remaining_edits,
            np.minimum(edits, right_lengths[active_pairs]),
        )
        diagonals = concat_ranges(lower, upper - lower + 1)
        pair = np.repeat(active_pairs, upper - lower + 1)
        idx = band_centers[pair] + diagonals
        start = left_starts[pair]
        rows = np.maximum(
            np.maximum(furthest_rows[idx], furthest_rows[idx + 1]) + 1,
            furthest_rows[idx - 1],
        )
        rows = np.minimum(
            rows, np.minimum(left_lengths[pair], right_lengths[pair] - diagonals)
        )
        furthest_rows[idx] = (
            _extend_diagonals(
                left, right, start + rows, right_starts[pair] - start + diagonals
            )
            - start
        )
        is_done = (
            furthest_rows[band_centers[active_pairs] + end_diagonal]
            == left_lengths[active_pairs]
        )
        distances[active_pairs[is_done]] = edits
        active_pairs = active_pairs[~is_done & (remaining_edits > 0)]
        edits = edits + 1
    return distances


def _concat_with_sentinel(
    sequences: Sequence[np.ndarray], sentinel: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate `sequences` with `sentinel` after each. Return the array, start offsets and lengths."""
    lengths = np.fromiter(map(len, sequences), np.int64)
    return (
        np.insert(np.concatenate(sequences), np.cumsum(lengths), sentinel),
        lengths_to_offsets(lengths + 1)[:-1],
        lengths,
    )


def _extend_diagonals(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Advance each row along its diagonal to the first mismatch, using increasing strides."""
    active = np.flatnonzero(left[rows] == right[rows + diagonals])
    stride = 8
    while len(active):
        stride = min(8 * stride, MAX_COMPARISONS_PER_BATCH // len(active) + 1)
        lookahead = rows[active, None] + np.arange(stride)
        mismatches = left.take(lookahead, mode="clip") != right.take(
            lookahead + diagonals[active, None], mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        rows[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active = active[~has_mismatch]
    return rows
