"""Jobs that match requested titles to captured search results and diagnose unmatched requests."""

from pyspark.sql import DataFrame, SparkSession

from reelmatch.operators import history, matching, shortlists, similarity
from reelmatch.sources.tables import read_table


def _read_requests_and_candidates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "movie_requests"),
        read_table(spark, data_dir, "search_candidates"),
    )


def shortlist_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten films from each search's latest capture, with their release years."""
    candidates_df = read_table(spark, data_dir, "search_candidates")
    return shortlists.explode_titled_candidates(
        shortlists.from_latest_captures(candidates_df)
    )


def list_exact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to every film in its search's shortlist with an exact title match."""
    return matching.find_exact_matches(*_read_requests_and_candidates(spark, data_dir))


def pick_newest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each request's exact match with the latest release year, breaking ties by result rank."""
    return matching.find_best_matches(*_read_requests_and_candidates(spark, data_dir))


def count_request_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the search results examined, skipped and matched for each request."""
    return matching.count_matches(*_read_requests_and_candidates(spark, data_dir))


def explain_unmatched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests without an exact match, each with a reason code."""
    return matching.find_unmatched_requests(
        *_read_requests_and_candidates(spark, data_dir)
    )


def find_ambiguous_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested titles that match multiple films, with the best match and the tiebreaker used."""
    return matching.ambiguous_titles(*_read_requests_and_candidates(spark, data_dir))


def compare_result_limits(
    spark: SparkSession, data_dir: str, max_limit: int = 30
) -> DataFrame:
    """Compare the matches at each result limit up to `max_limit` with those at the default of ten."""
    return matching.result_limit_effects(
        *_read_requests_and_candidates(spark, data_dir), max_limit
    )


def suggest_near_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest title by edit distance from each unmatched name's own search results."""
    return matching.find_nearest_titles(*_read_requests_and_candidates(spark, data_dir))


def match_similar_titles(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Fuzzy match names against film titles from all searches, skipping names with an exact match."""
    return similarity.find_similar_titles(
        *_read_requests_and_candidates(spark, data_dir), threshold
    )


def recover_with_runner_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fall back to the next usable match for requests whose best match has a failed detail page."""
    details_df = read_table(spark, data_dir, "film_details")
    return matching.find_fallback_matches(
        *_read_requests_and_candidates(spark, data_dir), details_df
    )


def match_as_of_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's search capture, best match and detail record as of the request time."""
    details_df = read_table(spark, data_dir, "film_details")
    return history.match_as_of_request(
        *_read_requests_and_candidates(spark, data_dir), details_df
    )


def track_winner_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the captures in which a requested title's best match changed."""
    return history.find_best_match_changes(
        *_read_requests_and_candidates(spark, data_dir)
    )
