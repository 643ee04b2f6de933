"""Links near-duplicate classes within a tile: a bucket's query block (`asking`) and candidate block (`asked`)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from reelmatch.llm.arrays import (
    label_connected_components,
    lengths_to_parent_indices,
    concat_ranges,
    runs,
)
from reelmatch.llm.chunks import batch_chunks, chunk_slices
from reelmatch.llm.order_minhash import PairwiseComparator, NearDuplicateRule

TILE_KEY_COLUMNS = ("bucket", "asking", "asked")

# One match merges two classes, so align each text with its best candidate first, then grow the count by this factor.
PARTNER_GROWTH = 8


def link_classes(
    rule: NearDuplicateRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a (`node`, `target`) edge for each class that is connected to a class with a smaller id.

    Input rows have a `class`, a `block` and a `text`, and must be sorted by `TILE_KEY_COLUMNS`.
    Candidate pairs are compared within the task and are never shuffled.
    """
    for members in _iter_tile_aligned_batches(batches):
        comparator = PairwiseComparator(members["text"], rule)
        classes, class_indices = np.unique(members["class"], return_inverse=True)
        roots = np.arange(len(classes))
        for pairs in _iter_similar_size_pairs(
            members, comparator.sizes, 1 - rule.edit_share
        ):
            pairs = pairs[np.not_equal(*roots[class_indices[pairs.T]])]
            bounds = comparator.similarity_bounds(*pairs.T)
            candidates = np.flatnonzero(bounds >= 1 - rule.edit_share)
            pairs = pairs[
                candidates[np.lexsort((-bounds[candidates], pairs[candidates, 0]))]
            ]
            top_k = 1
            while len(pairs):
                is_top_k = concat_ranges(0, runs(pairs[:, 0])[1]) < top_k
                edges = pairs[is_top_k][comparator.are_near(*pairs[is_top_k].T)]
                roots = label_connected_components(
                    len(roots), roots[class_indices[edges]]
                )[roots]
                pairs = pairs[~is_top_k & np.not_equal(*roots[class_indices[pairs.T]])]
                top_k = top_k * PARTNER_GROWTH
        is_merged = classes[roots] != classes
        yield pa.record_batch(
            {"node": classes[is_merged], "target": classes[roots[is_merged]]}
        )


def _tile_runs(members: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return runs(*(members[name].to_numpy() for name in TILE_KEY_COLUMNS))


def _iter_tile_aligned_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches that end on a tile boundary. Most tiles are tiny, so they are processed together."""
    buffered = []
    for chunk in batch_chunks(batches):
        if last_start := int(_tile_runs(chunk)[0][-1]):
            yield pa.concat_batches([*buffered, chunk[:last_start]])
            buffered = []
        buffered.append(chunk[last_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _iter_similar_size_pairs(
    members: pa.RecordBatch, sizes: np.ndarray, min_ratio: float
) -> Iterator[np.ndarray]:
    """Yield each tile's unique (query, candidate) row index pairs of similar size, in batches of bounded word count."""
    block = members["block"].to_numpy()
    tile = lengths_to_parent_indices(_tile_runs(members)[1]) << 40
    queries, candidates = (
        np.flatnonzero(block == members[name].to_numpy())
        for name in ("asking", "asked")
    )
    candidates = candidates[np.argsort((tile + sizes)[candidates])]
    starts, stops = (
        np.searchsorted(
            (tile + sizes)[candidates],
            tile[queries] + (sizes[queries] * factor).astype(np.int64),
            side,
        )
        for factor, side in ((min_ratio, "left"), (1 / min_ratio, "right"))
    )
    counts = stops - starts
    for chunk in chunk_slices(counts * (sizes[queries] + 32)):
        left = np.repeat(queries[chunk], counts[chunk])
        right = candidates[concat_ranges(starts[chunk], counts[chunk])]
        yield np.column_stack([left, right])[
            (block[left] != block[right]) | (left > right)
        ]
