"""Mines (anchor, positive, negative) triples for contrastive training from labelled embeddings.

A negative that scores almost as high as the positive is often a mislabelled positive, and one that
scores far lower gives no training signal, so negatives come from a window below each positive's score.
Scores are exact integers (see `residues`), so the triples are reproducible on any hardware.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmatch.llm import residues
from reelmatch.llm.vector_grid import (
    SHARD_ROWS,
    ids_and_matrix,
    is_finite_vector,
    search_grid,
)
from reelmatch.scratch import materialize

# A grid cell returns up to `positives` * `negatives` rows for each anchor in its block.
BLOCK_ROWS = 16_384
MAX_SCORES_PER_BATCH = 2**19

_EXCLUDED_SCORE = -residues.MAX_PRODUCT - 1
_PAIR_SCHEMA = "anchor_id long, positive_id long, positive_score long"
_TRIPLE_SCHEMA = f"{_PAIR_SCHEMA}, negative_id long, negative_score long"


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining up to `positives` per anchor and up to `negatives` per positive.

    Each vector component x is quantized to floor(`scale` * x). A negative's score must be between
    `least_share` and `greatest_share` of its positive's score, inclusive.
    """

    positives: int = 5
    negatives: int = 10
    least_share: Fraction = Fraction(30, 100)
    greatest_share: Fraction = Fraction(90, 100)
    scale: float = 256

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the minimum and maximum score allowed for a negative."""
        return math.ceil(self.least_share * positive_score), math.floor(
            self.greatest_share * positive_score
        )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    rule: MiningConfig = MiningConfig(),
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return triples as `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    `embeddings` has `vec_id`, `embedding` and `label`. A row's score is its inner product with the
    anchor. An anchor's positives are the top-scoring other rows with its label. A positive's
    negatives are the top-scoring rows with other labels inside its score window, ranked from 1.
    Ties go to the smaller id. A positive without negatives produces no output, which includes any
    positive scoring below zero, as its window is empty.

    Rows are skipped if the id, label or vector is null, or the vector contains a null or non-finite
    value. Zero and empty vectors are kept. Rows are deduplicated by id, keeping the smallest
    (label, vector). Only vectors of the same length are compared. Other columns are ignored.
    Fails instead of rounding if scores could exceed `residues.MAX_PRODUCT`.

    Each block of anchors is scored against each shard of rows twice: for positives, then for
    negatives. Rows are partitioned by id, so a very common label or vector does not cause skew.
    """
    vectors = _prepare_embeddings(embeddings, is_anchor)
    anchors = vectors.where("is_anchor")

    def run_search(queries: DataFrame, search_fn: partial, schema: str) -> DataFrame:
        def search_cell(shard: pa.Table, block: pa.Table) -> pa.Table:
            names = [column.split()[0] for column in schema.split(", ")]
            results = (
                search_fn(_GridCell(shard, block, rule.scale))
                if shard.num_rows and block.num_rows
                else ()
            )
            return pa.table(
                list(np.hstack([np.empty((len(names), 0), np.int64), *results])), names
            )

        return search_grid(
            vectors, materialize(queries), search_cell, schema, shard_rows, block_rows
        )

    pairs = run_search(anchors, partial(_GridCell.positives, rule=rule), _PAIR_SCHEMA)
    positives = (
        _top_k_per_group(pairs, ["anchor_id"], "positive", rule.positives)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(
            F.collect_list(F.array("positive_id", "positive_score")).alias("positives")
        )
    )
    triples = run_search(
        anchors.join(positives, "vec_id"),
        partial(_GridCell.negatives, rule=rule),
        _TRIPLE_SCHEMA,
    )
    return _top_k_per_group(
        triples, ["anchor_id", "positive_id"], "negative", rule.negatives
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _prepare_embeddings(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite_vector("embedding")
    )
    deduped = (
        embeddings.where(is_valid)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(
            F.min(F.struct("label", "embedding")).alias("row"),
            F.bool_or(is_anchor).alias("is_anchor"),
        )
    )
    label = F.col("row.label").cast("string")
    dimensions = F.size("row.embedding")
    return materialize(
        deduped.select(
            "vec_id",
            "row.embedding",
            "is_anchor",
            label.alias("label"),
            dimensions.alias("dimensions"),
        )
    )


def _top_k_per_group(
    candidates: DataFrame, group_cols: list[str], role: str, k: int
) -> DataFrame:
    """Keep the top `k` rows per group across all shards. Spark also applies the limit per task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc(f"{role}_score"), f"{role}_id")
    )
    return candidates.withColumn("rank", rank).where(F.col("rank") <= k)


class _GridCell:
    """A shard of rows and a block of anchors, both sorted by label and encoded as residues."""

    def __init__(self, shard: pa.Table, block: pa.Table, scale: float):
        shard = shard.sort_by("label")
        self.block = block.sort_by("label")
        (self.ids, rows), (self.anchor_ids, anchors) = ids_and_matrix(
            shard
        ), ids_and_matrix(self.block)
        rows, anchors = np.floor(scale * rows), np.floor(scale * anchors)
        self.primes = residues.select_primes(anchors, rows)
        self.rows, self.anchors = (
            residues.to_residues(matrix, self.primes) for matrix in (rows, anchors)
        )
        labels = shard["label"].to_numpy()
        anchor_labels = self.block["label"].to_numpy()
        self.same_label = np.column_stack(
            [np.searchsorted(labels, anchor_labels, side) for side in ("left", "right")]
        )

    def positives(self, rule: MiningConfig) -> Iterator[np.ndarray]:
        """Yield each anchor's top-scoring rows with the same label, excluding itself. Other labels are not scored."""
        spans, anchor_to_span = np.unique(self.same_label, axis=0, return_inverse=True)
        for span_idx, (start, stop) in enumerate(spans):
            ids = self.ids[start:stop]
            for anchor, scores in self._scores(
                np.flatnonzero(anchor_to_span == span_idx), slice(start, stop)
            ):
                anchor_id = self.anchor_ids[anchor]
                yield _select_top_k(
                    ids, scores, ids != anchor_id, rule.positives, anchor_id
                )

    def negatives(self, rule: MiningConfig) -> Iterator[np.ndarray]:
        """Yield the top-scoring rows with other labels in the score window of each of an anchor's `positives`."""
        positives = self.block["positives"].to_pylist()
        for anchor, scores in self._scores(np.arange(len(positives)), slice(None)):
            windows = [
                rule.window(positive_score) for _, positive_score in positives[anchor]
            ]
            scores[slice(*self.same_label[anchor])] = _EXCLUDED_SCORE
            candidates = _select_candidates(
                scores, min(upper for _, upper in windows), rule.negatives
            )
            top_ids = self.ids[candidates]
            top_scores = scores[candidates]
            for positive, (lower, upper) in zip(positives[anchor], windows):
                eligible = (top_scores >= lower) & (top_scores <= upper)
                yield _select_top_k(
                    top_ids,
                    top_scores,
                    eligible,
                    rule.negatives,
                    self.anchor_ids[anchor],
                    *positive,
                )

    def _scores(
        self, anchors: np.ndarray, rows: slice
    ) -> Iterator[tuple[int, np.ndarray]]:
        batch_size = MAX_SCORES_PER_BATCH // (len(self.ids[rows]) + 1) + 1
        for start in range(0, len(anchors), batch_size):
            batch = anchors[start : start + batch_size]
            yield from zip(
                batch,
                residues.inner_products(
                    self.anchors[:, batch], self.rows[:, rows], self.primes
                ),
            )


def _select_candidates(scores: np.ndarray, min_upper_bound: int, k: int) -> np.ndarray:
    """Return the indices of all scores above `min_upper_bound` and the next `k` highest, including ties.

    No score window can select a row outside this set.
    """
    count = min(np.count_nonzero(scores > min_upper_bound) + k, len(scores))
    return np.flatnonzero(
        scores >= max(np.partition(scores, -count)[-count], _EXCLUDED_SCORE + 1)
    )


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, eligible: np.ndarray, k: int, *constants: int
) -> np.ndarray:
    """Return the `constants`, ids and scores of the top `k` `eligible` rows, stacked along the first axis."""
    selected = np.flatnonzero(eligible)
    if len(selected) > k:
        selected = selected[scores[selected] >= np.partition(scores[selected], -k)[-k]]
    selected = selected[np.lexsort((ids[selected], -scores[selected]))[:k]]
    return np.stack(np.broadcast_arrays(*constants, ids[selected], scores[selected]))
