"""Pairs every query with every vector of the same dimensionality, in grid cells of bounded size."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.session import get_parallelism, get_shuffle_partitions

SHARD_ROWS = 32_768
BLOCK_ROWS = 65_536

# Shards and blocks of high-dimensional vectors get fewer rows, capping each at about 32 MB of doubles.
MAX_PART_VALUES = 2**22


def search_grid(
    index_df: DataFrame,
    query_df: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply `search(shard, block)` to every pair of an `index_df` shard and a `query_df` block.

    Both inputs need a unique `vec_id` and a `dimensions` column. Either side of a cell may be empty.
    Rows are hash-partitioned by id, so similar vectors do not skew a task's work or memory use.
    Each shard is replicated once per block, so blocks are large and are only made smaller to keep
    all cores busy.
    """
    shards, blocks = _compute_grid_shape(index_df, query_df, shard_rows, block_rows)
    index_df = index_df.withColumn("shard", _hash_partition_id(shards)).withColumn(
        "block", _explode_partition_ids(blocks)
    )
    query_df = query_df.withColumn("shard", _explode_partition_ids(shards)).withColumn(
        "block", _hash_partition_id(blocks)
    )
    keys = ("dimensions", "shard", "block")
    # Cells are compute-heavy for their size, so repartition explicitly to stop AQE from coalescing partitions.
    index_df, query_df = (
        df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
        for df in (index_df, query_df)
    )
    return (
        index_df.groupBy(*keys)
        .cogroup(query_df.groupBy(*keys))
        .applyInArrow(search, schema)
    )


def is_finite_vector(vector_column: str) -> Column:
    """Return true if the vector is non-null and all its values are finite, otherwise false or null."""
    return F.forall(vector_column, lambda value: F.abs(value) < float("inf"))


def ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the `vec_id` array and float64 `embedding` matrix of a non-empty shard or block."""
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    return rows["vec_id"].to_numpy(), values.astype(np.float64).reshape(
        rows.num_rows, -1
    )


def _compute_grid_shape(
    index_df: DataFrame, query_df: DataFrame, shard_rows: int, block_rows: int
) -> tuple[Column, Column]:
    """Return the shard and block counts for a row's `dimensions`; a count is null if its side has no such vectors."""
    shards = _count_partitions(index_df, shard_rows)
    blocks = _count_partitions(query_df, block_rows)
    for dimensions in shards.keys() & blocks.keys():
        blocks[dimensions] = max(
            blocks[dimensions],
            get_parallelism(query_df.sparkSession) // shards[dimensions],
        )
    return _lookup_partition_count(shards), _lookup_partition_count(blocks)


def _count_partitions(rows: DataFrame, rows_per_partition: int) -> dict[int, int]:
    """Return the minimum number of partitions needed for each `dimensions` value in `rows`."""
    row_counts = rows.groupBy("dimensions").count().toArrow().to_pydict()
    return {
        dimensions: math.ceil(
            count * max(1 / rows_per_partition, dimensions / MAX_PART_VALUES)
        )
        for dimensions, count in zip(row_counts["dimensions"], row_counts["count"])
    }


def _lookup_partition_count(counts_by_dim: dict[int, int]) -> Column:
    dimensions, counts = (
        F.lit(list(x)).cast("array<int>")
        for x in (counts_by_dim.keys(), counts_by_dim.values())
    )
    return F.try_element_at(F.map_from_arrays(dimensions, counts), "dimensions")


def _hash_partition_id(num_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("vec_id"), num_partitions).cast("int")


def _explode_partition_ids(num_partitions: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_partitions - 1))
