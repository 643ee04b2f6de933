"""Approximate request statistics that shuffle fixed-size sketches instead of titles."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmatch.functions.text import title_key

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
SKETCH_MERGE_GROUPS = 256


def approx_distinct_titles_by_day(requests: DataFrame) -> DataFrame:
    """Return daily request counts with approximate daily and cumulative distinct title counts."""
    # Hash the titles because the sketch would ignore '', which counts as a title.
    title_hash = F.when(
        F.col("movie_name").isNotNull(), F.xxhash64(title_key("movie_name"))
    )
    daily_sketches = requests.groupBy(
        F.col("requested_at").cast("date").alias("request_day")
    ).agg(
        F.count("*").alias("requests"),
        F.hll_sketch_agg(title_hash, HLL_PRECISION).alias("sketch"),
    )
    # This unpartitioned window processes only one sketch per day, regardless of request volume.
    cumulative_window = Window.orderBy("request_day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily_sketches.select(
        "request_day",
        "requests",
        F.hll_sketch_estimate("sketch").alias("titles_that_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "titles_to_date"
        ),
    )


def find_frequent_titles(requests: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return every title that accounts for at least `min_share` of the requests with a non-null name.

    Titles below half that share are never returned. A frequent-items sketch tracking k titles has
    an error under 3/k of the requests, which is kept below a quarter of `min_share`. The per-task
    sketches are merged in two stages.
    """
    max_tracked = math.ceil(12 / min_share)
    merge_group = F.pmod(F.spark_partition_id(), F.lit(SKETCH_MERGE_GROUPS))
    merged = (
        requests.where(F.col("movie_name").isNotNull())
        .select(
            title_key("movie_name").alias("title_key"), merge_group.alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(title_key, {max_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("named_requests"),
        )
        # Group by a constant so that empty input yields no rows. Combining zero sketches would fail.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("named_requests").alias("named_requests"),
        )
    )
    top_titles = F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_tracked})"))
    return merged.select(
        top_titles.alias("title_key", "estimated_requests"), "named_requests"
    ).where(F.col("estimated_requests") >= F.col("named_requests") * (0.75 * min_share))
