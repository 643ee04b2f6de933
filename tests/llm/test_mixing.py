"""Test Poisson resampling against the cumulative distribution function and the target weights."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
import xxhash
from pyspark.sql import functions as F

from reelmatch.llm import mixing, plans
from reelmatch.llm.mixing import (
    mix_sources,
    poisson_mass,
    poisson_quantile,
    source_rates,
)
from tests.llm.support import with_clashing_columns
from tests.support.compare import assert_same_rows, load, collect_rows
from tests.support.rows import evaluate_column, table

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def make_corpus(spark):
    source_expr = (
        "CASE WHEN id < 6400 THEN 'large' WHEN id < 8000 THEN 'small' END AS source"
    )
    return spark.range(8400, numPartitions=3).selectExpr(
        "id AS doc_id", source_expr, "'text' AS text"
    )


def quantile(probability, mean):
    pmf = (
        (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
        if mean
        else [1]
    )
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def test_poisson_quantile_inverts_cdf(spark):
    rows = [
        (p, mean)
        for p in (1e-9, 0.01, 0.37, 0.5, 0.9, 0.999999)
        for mean in (0, 0.01, 1, 7.5, 120, 5000)
    ]
    quantile_col = poisson_quantile(
        F.col("p"), F.col("mean"), poisson_mass(F.col("mean"))
    )
    assert evaluate_column(spark, "p double, mean double", rows, quantile_col) == [
        quantile(*row) for row in rows
    ]


def test_source_rates_use_weights_or_fall_back_to_temperature(spark):
    weighted_rates_df = source_rates(
        make_corpus(spark), {"small": 3, None: 1, "absent": 9}, epochs=2, size=F.lit(1)
    )
    assert_same_rows(
        weighted_rates_df,
        [
            ("large", 6400.0, 0.0, 0.0),
            ("small", 1600.0, 0.75, 7.875),
            (None, 400.0, 0.25, 10.5),
        ],
    )
    temperature_rates_df = source_rates(make_corpus(spark)).select(
        "source", "target_weight", "rate"
    )
    assert_same_rows(
        temperature_rates_df,
        [("large", 4 / 7, 0.75), ("small", 2 / 7, 1.5), (None, 1 / 7, 3.0)],
    )
    with pytest.raises(ValueError, match="negative"):
        source_rates(make_corpus(spark), {"small": -1})


def test_mix_matches_weights_and_is_independent_of_partitioning_and_join_strategy(
    spark, tiny_tasks, monkeypatch
):
    rates_df = source_rates(make_corpus(spark))
    mixed_rows = collect_rows(mix_sources(make_corpus(spark), rates_df))
    assert Counter(row[1] for row in mixed_rows) == pytest.approx(
        {"large": 4800, "small": 2400, None: 1200}, rel=0.08
    )
    assert Counter(row[1] for row in mixed_rows[:840]) == pytest.approx(
        {"large": 480, "small": 240, None: 120}, rel=0.3
    )
    copy_counts = Counter(row[0] for row in mixed_rows)
    assert sum(n not in copy_counts for n in range(6400)) == pytest.approx(
        6400 * math.exp(-0.75), rel=0.05
    )
    assert {(row[0], row[3]) for row in mixed_rows} == {
        (n, copy) for n in copy_counts for copy in range(copy_counts[n])
    }
    assert mixed_rows == sorted(mixed_rows, key=lambda row: row[-1])

    assert collect_rows(mix_sources(make_corpus(spark), rates_df, seed=1)) != mixed_rows
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 0)
    assert (
        collect_rows(mix_sources(make_corpus(spark).repartition(5), rates_df))
        == mixed_rows
    )


def test_handles_edge_case_rows_high_sampling_rate_and_column_collisions(spark):
    rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (None, "a", "y"),
        (2, "b", "z" * 1_000_000),
        (3, "c", None),
        (4, "c", ""),
    ]
    documents_df = with_clashing_columns(
        table(spark, DOCUMENT_SCHEMA, rows), "copy", "rate", "_count", "size"
    )
    mixed_df = mix_sources(
        documents_df, source_rates(documents_df, {"a": 0.003, "b": 0.997, "c": 5})
    )
    assert mixed_df.columns == [*documents_df.columns, "shuffle_key"]
    copy_counts = Counter(
        row
        for row in collect_rows(
            mixed_df.where("source != 'b'").select("doc_id", "rate", "_count")
        )
    )
    assert copy_counts == pytest.approx(
        {(1, "rate", "_count"): 2000, (None, "rate", "_count"): 1000}, rel=0.15
    )


def test_empty_table_or_empty_weights_yield_no_rows(spark):
    empty_df = table(spark, DOCUMENT_SCHEMA, [])
    assert mix_sources(empty_df, source_rates(empty_df)).count() == 0
    assert (
        mix_sources(make_corpus(spark), source_rates(make_corpus(spark), {})).count()
        == 0
    )


def test_job_copies_whole_documents_with_one_shuffle_and_no_python_udfs(
    spark, data_dir
):
    mixed_df = plans.mix_document_sources(spark, data_dir)
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("- Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    )
    documents = {tuple(row.values()) for row in load(data_dir, "documents")}
    rows = collect_rows(mixed_df.drop("copy", "shuffle_key"))
    assert set(rows) <= documents and len(rows) == pytest.approx(
        len(documents), rel=0.1
    )


def test_salted_join_preserves_colliding_columns(spark, tiny_tasks, monkeypatch):
    documents_df = with_clashing_columns(
        make_corpus(spark), "_salt", "_pieces", "_hot_key"
    )
    rates_df = source_rates(documents_df)
    expected = collect_rows(mix_sources(documents_df, rates_df))
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 0)
    assert collect_rows(mix_sources(documents_df, rates_df)) == expected


def hash_integers(*numbers_and_widths):
    digest = 42
    for number, width in numbers_and_widths:
        digest = xxhash.xxh64_intdigest(number.to_bytes(width, "little"), digest)
    return digest


def test_job_copies_and_row_order_match_hash_reference(spark, data_dir):
    documents = load(data_dir, "documents")
    source_sizes = Counter()
    expected = []
    for row in documents:
        source_sizes[row["source"]] += len(row["text"])
    size_per_weight = source_sizes.total() / sum(map(math.sqrt, source_sizes.values()))
    for row in documents:
        doc_hash = hash_integers((0, 4), (row["doc_id"], 8))
        for copy in range(
            quantile(
                (doc_hash >> 11) / 2**53,
                size_per_weight / math.sqrt(source_sizes[row["source"]]),
            )
        ):
            expected.append(
                (hash_integers((doc_hash, 8), (copy, 8)), row["doc_id"], copy)
            )
    mixed_df = plans.mix_document_sources(spark, data_dir).select("doc_id", "copy")
    assert collect_rows(mixed_df) == [row[1:] for row in sorted(expected)]
