"""Request demand metrics for sizing and prioritizing the fetch workload."""

from pyspark.sql import DataFrame, SparkSession

from reelmatch.operators import demand, matching
from reelmatch.profiles import STORED_SITE
from reelmatch.sources.tables import read_table


def plan_distinct_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct search URLs to fetch, with request counts for each."""
    return matching.aggregate_by_search_url(
        read_table(spark, data_dir, "movie_requests"), STORED_SITE
    )


def estimate_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct titles requested."""
    return demand.approx_distinct_titles_by_day(
        read_table(spark, data_dir, "movie_requests")
    )


def estimate_frequent_titles(
    spark: SparkSession, data_dir: str, share: float = 0.004
) -> DataFrame:
    """Find the titles that make up at least `share` of the requests."""
    return demand.find_frequent_titles(
        read_table(spark, data_dir, "movie_requests"), share
    )
