"""Mixes sources to target weights by Poisson resampling, using only built-in Spark functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.operators.keyed import lookup_join
from reelmatch.operators.naming import unique_column_name
from reelmatch.scratch import materialize
from reelmatch.session import get_shuffle_partitions

# Sources are keyed by a fixed-size digest, so the broadcast rate table is about 10 MB at this limit.
MAX_BROADCAST_SOURCES = 100_000

# Documents with more copies than this are replicated across several tasks.
COPIES_PER_TASK = 64

# All but 1e-20 of the Poisson probability mass lies within this multiple of sqrt(mean + 4) of the mean.
_POISSON_TAIL_WIDTH = 10


def source_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the `size`, `target_weight` and required sampling `rate` for each `source`.

    Size defaults to the character length of `text`; pass `size` to use another measure. Null and
    negative sizes count as 0. The mix is `epochs` times the size of the input. `weights` need not
    sum to one; unlisted sources get zero weight, and the key None refers to the null source. By
    default, weights are proportional to `size ** (1 / temperature)`, which upsamples small sources.
    Sources of size 0 get zero weight, and the remaining weights are normalised to sum to one.
    """
    if (
        not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values()))
        or temperature <= 0
    ):
        raise ValueError(
            "Weights and epochs must be finite and not negative, and the temperature positive"
        )
    doc_size = F.greatest(F.length("text") if size is None else size, F.lit(0))
    sizes_df = materialize(
        documents.groupBy("source").agg(F.sum(doc_size).cast("double").alias("size"))
    )

    raw_weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    weight = F.when(F.col("size") > 0, raw_weight).otherwise(0.0)
    total_size, total_weight = sizes_df.agg(F.sum("size"), F.sum(weight)).first()
    target_weight = weight / (total_weight or 1)
    rate = F.zeroifnull(
        F.try_divide(target_weight * epochs * (total_size or 0), "size")
    )
    return sizes_df.select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document Poisson(`rate`) times, using the rate of its `source`, and shuffle the result.

    `rates` has one row per source, as returned by `source_rates`; unmatched documents are dropped.
    The join on `source` is null-safe. Adds a zero-based `copy` index and a `shuffle_key` by which
    the result is globally sorted.

    Counts and order derive from a hash of `seed` and `doc_id`, or `text` when the id is null, so
    task retries are deterministic and duplicate rows each get the same number of copies.
    """
    key_col, hash_col, rate_col, mass_col, count_col, start_col = (
        unique_column_name(documents, name)
        for name in ("_key", "_draw", "_rate", "_mass", "_count", "_first")
    )
    join_key = F.coalesce(
        F.unhex(F.md5(F.col("source").cast("string"))), F.lit(b"")
    ).alias(key_col)
    lookup_df = rates.select(
        join_key,
        F.col("rate").alias(rate_col),
        poisson_mass(F.col("rate")).alias(mass_col),
    )
    n_sources, max_rate = rates.agg(F.count("*"), F.max("rate")).first()

    doc_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    )
    keyed_df = documents.select("*", join_key, doc_hash.alias(hash_col))
    if n_sources <= MAX_BROADCAST_SOURCES:
        joined_df = keyed_df.join(F.broadcast(lookup_df), key_col)
    else:
        joined_df = lookup_join(
            keyed_df, lookup_df, key_col, "inner", spread_by=hash_col
        )

    counts_df = joined_df.withColumn(
        count_col,
        poisson_quantile(
            _hash_to_uniform(F.col(hash_col)), F.col(rate_col), F.col(mass_col)
        ),
    )
    chunks_df = counts_df.withColumn(
        start_col, _explode_range(F.lit(0), F.col(count_col), COPIES_PER_TASK)
    )
    if (max_rate or 0) > COPIES_PER_TASK:
        chunks_df = chunks_df.repartition(
            get_shuffle_partitions(documents.sparkSession), hash_col, start_col
        )
    stop = F.least(F.col(start_col) + COPIES_PER_TASK, F.col(count_col))
    copies_df = chunks_df.withColumn("copy", _explode_range(F.col(start_col), stop))
    keyed_copies_df = copies_df.withColumn(
        "shuffle_key", _hash_to_uniform(F.xxhash64(hash_col, "copy"))
    )
    return _sort_by_uniform_key(
        keyed_copies_df.drop(
            key_col, hash_col, rate_col, mass_col, count_col, start_col
        )
    )


def poisson_mass(mean: Column) -> Column:
    """Return the normalising constant for `poisson_quantile`: the sum of the unnormalised Poisson terms."""
    return _sum_poisson_terms(mean, F.lit(0.0))["sum"]


def poisson_quantile(probability: Column, mean: Column, mass: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds `probability`."""
    return _sum_poisson_terms(mean, probability * mass)["count"]


def _sum_poisson_terms(mean: Column, level: Column) -> Column:
    """Return the `sum` of the Poisson terms and the `count` at which the running sum first exceeds `level`.

    Terms are relative to the first non-negligible one because `exp(-mean)` underflows for a large mean.
    """
    half_width = _POISSON_TAIL_WIDTH * F.sqrt(mean + 4)
    min_count = F.greatest(F.floor(mean - half_width), F.lit(0))
    max_count = F.ceil(mean + half_width)

    def make_state(term: Column, total: Column, count: Column) -> Column:
        return F.struct(term.alias("term"), total.alias("sum"), count.alias("count"))

    def add_term(acc: Column, count: Column) -> Column:
        total = acc["sum"] + acc["term"]
        should_advance = (total <= level) & (total > acc["sum"])
        return make_state(
            acc["term"] * mean / (count + 1),
            total,
            acc["count"] + should_advance.cast("int"),
        )

    return F.aggregate(
        F.sequence(min_count, max_count),
        make_state(F.lit(1.0), F.lit(0.0), min_count),
        add_term,
    )


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)).cast("array<string>"),
        F.lit(list(named_weights.values())).cast("array<double>"),
    )
    source_weight = F.zeroifnull(
        F.try_element_at(weight_map, F.col("source").cast("string"))
    )
    return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
        source_weight
    )


def _hash_to_uniform(hash_value: Column) -> Column:
    """Convert the top 53 bits of a 64-bit hash to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)


def _explode_range(start: Column, stop: Column, step: int = 1) -> Column:
    return F.explode(F.when(start < stop, F.sequence(start, stop - 1, F.lit(step))))


def _sort_by_uniform_key(rows: DataFrame) -> DataFrame:
    """Sort globally by `shuffle_key`. The key is uniform, so range partitioning needs no sampling pass."""
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    partition_id = F.least(
        F.floor(F.col("shuffle_key") * n_partitions), F.lit(n_partitions - 1)
    ).cast("int")
    return rows.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
