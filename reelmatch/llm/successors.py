"""Pairs each document with its neighbour in id order, without a single-partition window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmatch.llm.columns import sanitize_text
from reelmatch.session import get_shuffle_partitions

SLICES_PER_TASK = 8


def with_next_text(documents: DataFrame) -> DataFrame:
    """Add the text of the document with the next lower id as `next`; the lowest id wraps around to the highest.

    Null ids sort first, and ties on id are broken by text. Returns one row per input row, with the
    columns `doc_id`, `text` and `next`.

    Ids are range-partitioned into slices at quantiles. The last document of each slice is replicated
    to the following slice, so the window can be partitioned by slice and texts are shuffled only once.
    """
    documents = documents.select("doc_id", sanitize_text().alias("text"))
    num_slices = SLICES_PER_TASK * get_shuffle_partitions(documents.sparkSession)
    probabilities = F.expr(
        f"array({', '.join(f'{i / num_slices}D' for i in range(1, num_slices))})"
    )
    quantiles = documents.agg(
        F.percentile_approx("doc_id", probabilities, 4 * num_slices)
    ).first()[0] or [0]
    # Quantiles are computed as doubles, so for very large ids they may not match an actual id.
    max_ids = documents.groupBy(_find_slice_index(quantiles).alias("slice")).agg(
        F.max("doc_id").alias("end")
    )
    upper_bounds = sorted(max_ids.toArrow()["end"].drop_null().to_pylist()) or [0]

    sliced = documents.withColumn("own", _find_slice_index(upper_bounds))
    is_slice_end = F.get(_id_array(upper_bounds), F.col("own")) == F.col("doc_id")
    replica_flags = F.when(is_slice_end, F.lit([False, True])).otherwise(F.lit([False]))
    replicated = sliced.withColumn("is_guest", F.explode(replica_flags))
    replicated = replicated.withColumn(
        "slice", (F.col("own") + F.col("is_guest").cast("int")) % len(upper_bounds)
    )
    lag_text = F.lag("text", default="").over(
        Window.partitionBy("slice").orderBy(F.desc("is_guest"), "doc_id", "text")
    )
    return (
        replicated.withColumn("next", lag_text)
        .where(~F.col("is_guest"))
        .select("doc_id", "text", "next")
    )


def _id_array(ids: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{doc_id}L' for doc_id in ids)})")


def _find_slice_index(upper_bounds: list[int]) -> Column:
    """Count the sorted `upper_bounds` that are less than a row's `doc_id`, using binary search."""

    def advance_index(index: Column, step: Column) -> Column:
        exceeds_bound = F.get(_id_array(upper_bounds), index + step - 1) < F.col(
            "doc_id"
        )
        return F.when(exceeds_bound, index + step).otherwise(index)

    return F.aggregate(
        F.lit([2**i for i in reversed(range(len(upper_bounds).bit_length()))]),
        F.lit(0),
        advance_index,
    )
