"""Test vantage-point tree search against brute-force k-nearest-neighbour search."""

import numpy as np
import pytest

from reelmatch.llm import neighbours, plans, plans_sql, vector_grid
from reelmatch.llm.neighbours import nearest_neighbours
from reelmatch.llm.vantage_tree import KnnSearch, VantageTree
from tests.llm.support import assert_matches_sql, with_clashing_columns
from tests.support.compare import assert_same_rows, load, collect_rows
from tests.support.rows import table

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(ids, vectors, query_indices, k):
    for query_index in query_indices:
        scores = np.cumsum(vectors * vectors[query_index], axis=1)[:, -1]
        top_k = [row for row in np.lexsort([ids, -scores]) if row != query_index][:k]
        yield from ((ids[query_index], ids[row], scores[row]) for row in top_k)


def search(vectors, pruning_factor):
    ids = np.arange(len(vectors))
    return KnnSearch(
        VantageTree(ids, vectors, leaf_rows=16),
        ids[::20],
        vectors[::20],
        10,
        pruning_factor,
    )


@pytest.mark.parametrize("dimensions", [1, 3, 40])
def test_pruning_factor_one_is_exact_with_varying_norms_and_duplicates(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(1500, dimensions)) * rng.lognormal(size=(1500, 1))
    vectors[::3] = 20 * vectors[0]
    expected = brute_force_knn(np.arange(1500), vectors, range(0, 1500, 20), 10)
    assert list(zip(*search(vectors, 1).results())) == list(expected)


def test_pruning_reduces_comparisons_as_factor_increases():
    vectors = np.random.default_rng(0).normal(size=(4000, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    exact = search(vectors, 1)
    approximate = search(vectors, plans.PRUNING_FACTOR)
    assert approximate.comparisons < exact.comparisons < 0.2 * 200 * 4000
    assert (
        len({*zip(*exact.results())} & {*zip(*approximate.results())}) >= 0.9 * 200 * 10
    )


def test_handles_edge_case_vectors_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
        (4, [9.0, 9.0]),
        (5, [1.0, 1.0, 1.0]),
        (None, [5.0, 5.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors_df = with_clashing_columns(
        table(spark, VECTOR_SCHEMA, rows), "score", "shard", "dimensions"
    )
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id NOT IN (2, 3, 4)"),
        shard_rows=2,
        block_rows=1,
    )
    assert_same_rows(result_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])


def test_handles_empty_tables_and_rejects_invalid_factor(spark):
    vectors_df = table(spark, VECTOR_SCHEMA, [(1, [1.0])])
    empty_df = table(spark, VECTOR_SCHEMA, [])
    assert (
        nearest_neighbours(vectors_df, empty_df).count()
        == nearest_neighbours(empty_df, vectors_df).count()
        == 0
    )
    with pytest.raises(ValueError, match="at least 1"):
        nearest_neighbours(vectors_df, vectors_df, factor=0.5)


def test_search_with_many_shards_and_blocks_matches_sql(spark, data_dir):
    vectors_df = plans.read_corpus_table(spark, data_dir, "embeddings")
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), shard_rows=120, block_rows=10
    )
    assert_matches_sql(result_df, plans_sql.EXACT_NEIGHBOURS_SQL, data_dir)


def test_shard_count_grows_with_dimensions_and_batched_queries_match_sql(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(vector_grid, "MAX_PART_VALUES", 6400)
    monkeypatch.setattr(neighbours, "QUERIES_AT_ONCE", 7)
    dimensions_df = spark.range(2000).selectExpr("if(id % 2 = 0, 2, 640) AS dimensions")
    assert vector_grid._count_partitions(dimensions_df, 500) == {2: 2, 640: 100}
    vectors_df = plans.read_corpus_table(spark, data_dir, "embeddings")
    result_df = nearest_neighbours(vectors_df, vectors_df.where("vec_id % 20 = 0"))
    assert_matches_sql(result_df, plans_sql.EXACT_NEIGHBOURS_SQL, data_dir)


def test_approximate_search_is_independent_of_query_partitioning(spark):
    vectors_df = table(
        spark,
        VECTOR_SCHEMA,
        list(enumerate(np.random.default_rng(0).normal(size=(3000, 6)).tolist())),
    )
    queries_df = vectors_df.where("vec_id % 20 = 0")
    large_blocks_df, small_blocks_df = (
        nearest_neighbours(vectors_df, queries_df, factor=50, block_rows=size)
        for size in (150, 5)
    )
    assert (
        set(collect_rows(large_blocks_df))
        == set(collect_rows(small_blocks_df))
        != set(collect_rows(nearest_neighbours(vectors_df, queries_df)))
    )


def test_job_recall_is_at_least_99_percent(spark, large_data_dir):
    rows = load(large_data_dir, "embeddings")
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    expected = set(brute_force_knn(ids, vectors, np.flatnonzero(ids % 20 == 0), 20))
    actual = collect_rows(
        plans.find_nearest_embeddings(spark, large_data_dir).drop("rank")
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.99 * len(expected)
