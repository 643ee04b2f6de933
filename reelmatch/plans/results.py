"""Maintenance, export and summary jobs for the stored results table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch import scratch
from reelmatch.operators import history, results
from reelmatch.sinks import text
from reelmatch.sinks.tables import publish
from reelmatch.sources.tables import read_table


def _read_stored_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_movies")


def compact_stored_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stored results to `compacted_movies`, dropping duplicates appended by reruns."""
    path = f"{scratch.resolve_output_folder(spark, output_dir)}/compacted_movies"
    return publish(
        results.deduplicate_results(_read_stored_movies(spark, data_dir)), path
    )


def export_results_as_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the results to new `csv` and `json` folders, then read both back and return their union."""
    output_dir = scratch.resolve_output_folder(spark, output_dir)
    stored_df = _read_stored_movies(spark, data_dir)
    text.write_csv(stored_df, f"{output_dir}/csv")
    text.write_json_lines(stored_df, f"{output_dir}/json")
    csv_df = text.read_csv(spark, f"{output_dir}/csv", stored_df.schema)
    json_df = text.read_json_lines(spark, f"{output_dir}/json", stored_df.schema)
    return csv_df.select(F.lit("csv").alias("file_format"), "*").union(
        json_df.select(F.lit("json"), "*")
    )


def diff_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes between consecutive successful lookups of each title."""
    return history.find_result_changes(_read_stored_movies(spark, data_dir))


def summarize_scores_by_genre_and_rating(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compare critic and audience scores by genre and age rating, with subtotals."""
    return results.scores_by_genre_and_rating(_read_stored_movies(spark, data_dir))


def top_films_per_genre(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top `limit` films per genre, ranked by critic score."""
    return results.best_films_per_genre(_read_stored_movies(spark, data_dir), limit)


def sample_results_for_review(
    spark: SparkSession, data_dir: str, size: int = 50
) -> DataFrame:
    """Return a deterministic sample, stratified by status class, for manual review."""
    return results.sample_by_status(_read_stored_movies(spark, data_dir), size)


def estimate_field_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of value lengths per column, for sizing database columns."""
    return results.compute_field_length_stats(_read_stored_movies(spark, data_dir))
