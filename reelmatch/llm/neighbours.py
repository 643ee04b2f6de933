"""Nearest-neighbour search by inner product, using one vantage-point tree per vector shard."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmatch.llm.vantage_tree import KnnSearch, VantageTree
from reelmatch.llm.vector_grid import (
    BLOCK_ROWS,
    SHARD_ROWS,
    ids_and_matrix,
    is_finite_vector,
    search_grid,
)
from reelmatch.scratch import materialize

# Number of queries batched into one tree traversal.
QUERIES_AT_ONCE = 2_048


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    factor: float = 1.0,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top `k` vectors by inner product for each query, as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding` columns. A query never matches its own id, and ties go
    to the smaller id. The search is exact when `factor` is 1; larger values prune more of each tree
    and may miss neighbours. Scores are always exact, in double precision.

    Rows are ignored if the id is null, or if the vector is null, empty, all zeros, or contains a null
    or non-finite value. Repeated ids are deduplicated by keeping the lexicographically smallest vector.
    Only vectors with the same dimensions are compared.

    Each task searches one shard of about `shard_rows` vectors for one block of about `block_rows`
    queries, fewer for high-dimensional vectors. Every query runs against every shard; see `search_grid`.
    """
    if k < 1 or factor < 1:
        raise ValueError("k and factor must be at least 1")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if shard.num_rows and block.num_rows:
            tree = VantageTree(*ids_and_matrix(shard))
            for offset in range(0, block.num_rows, QUERIES_AT_ONCE):
                query_batch = ids_and_matrix(block.slice(offset, QUERIES_AT_ONCE))
                results.append(KnnSearch(tree, *query_batch, k, factor).results())
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    schema = "query_id long, vec_id long, score double"
    hits = search_grid(
        _prepare_vectors(vectors),
        _prepare_vectors(queries),
        search_shard,
        schema,
        shard_rows,
        block_rows,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    is_finite = is_finite_vector("embedding")
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    by_id = rows.where(is_valid).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    deduped = by_id.agg(F.min("embedding").alias("embedding"))
    return materialize(deduped.withColumn("dimensions", F.size("embedding")))
