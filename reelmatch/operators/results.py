"""Aggregations and data quality checks for lookup results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmatch.functions.films import (
    known_genres,
    score_value,
    split_genres,
    status_class,
)
from reelmatch.functions.text import fill_not_available, strip, title_key, utf16_length
from reelmatch.operators.keyed import newest, top_n_per_key
from reelmatch.schemas import (
    COLUMN_WIDTHS,
    FILM_FIELDS,
    NOT_AVAILABLE,
    REPORT_HEADERS,
    RESULT_FIELDS,
    STATUS_SUCCESS,
)

LENGTH_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def conform_columns(df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Select only `keep_cols`, then the twelve result fields as strings, using '' for missing fields."""
    return df.select(
        *keep_cols,
        *(
            (F.col(field).cast("string") if field in df.columns else F.lit("")).alias(
                field
            )
            for field in RESULT_FIELDS
        ),
    )


def with_report_headers(results: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Select `keep_cols`, then the twelve result fields renamed to their display names."""
    return results.select(*keep_cols, *RESULT_FIELDS).withColumnsRenamed(REPORT_HEADERS)


def width_violations(widths: dict[str, int] = COLUMN_WIDTHS) -> Column:
    """Return an array of (`field_name`, `actual_width`, `max_width`) for values over their limit."""
    limits = F.lit(list(widths.values()))
    # A string never has more UTF-16 code units than UTF-8 bytes, so most values can skip the count.
    actual_widths = F.zip_with(
        F.array(*widths),
        limits,
        lambda text, limit: F.when(F.octet_length(text) > limit, utf16_length(text)),
    )
    checks = F.arrays_zip(
        F.lit(list(widths)).alias("field_name"),
        actual_widths.alias("actual_width"),
        limits.alias("max_width"),
    )
    return F.filter(checks, lambda check: check["actual_width"] > check["max_width"])


def split_by_width(
    results: DataFrame, widths: dict[str, int] = COLUMN_WIDTHS
) -> tuple[DataFrame, DataFrame]:
    """Split into rows that fit `widths` and invalid rows, untruncated and with their `violations`."""
    checked = results.withColumn("violations", width_violations(widths))
    is_valid = F.size("violations") == 0
    return checked.where(is_valid).drop("violations"), checked.where(~is_valid)


def filter_successful_lookups(results: DataFrame) -> DataFrame:
    """Keep successful lookups with a non-null name and add their `title_key`."""
    succeeded = (F.col("status") == STATUS_SUCCESS) & F.col("movie_name").isNotNull()
    return results.where(succeeded).withColumn("title_key", title_key("movie_name"))


def get_latest_films(results: DataFrame) -> DataFrame:
    """Return each title's latest successful row, with validated `critic_value` and `audience_value`."""
    return newest(
        filter_successful_lookups(results), ["title_key"], ["id"]
    ).withColumns(
        {
            "critic_value": score_value("tomatometer_score"),
            "audience_value": score_value("audience_score"),
        }
    )


def deduplicate_results(results: DataFrame) -> DataFrame:
    """Deduplicate on the result fields, reporting the lowest `id`, `last_id` and number of `copies`."""
    return (
        results.groupBy(*RESULT_FIELDS)
        .agg(
            F.min("id").alias("id"),
            F.max("id").alias("last_id"),
            F.count("*").alias("copies"),
        )
        .select("id", *RESULT_FIELDS, "last_id", "copies")
    )


def compute_fill_rates(results: DataFrame) -> DataFrame:
    """Count filled, 'N/A' and blank values in successful lookups, per run and film field."""

    def count_missing(field: str) -> Column:
        return F.struct(
            F.lit(field).alias("field_name"),
            F.count_if(F.col(field) == NOT_AVAILABLE).alias("not_available"),
            F.count_if(F.nvl(strip(field), F.lit("")) == "").alias("blank"),
        )

    filled = F.col("successes") - F.col("not_available") - F.col("blank")
    return (
        results.where(F.col("status") == STATUS_SUCCESS)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("successes"),
            F.array(*map(count_missing, FILM_FIELDS)).alias("fields"),
        )
        .select("run_id", "successes", F.inline("fields"))
        .select(
            "run_id",
            "field_name",
            "successes",
            filled.alias("filled"),
            "not_available",
            "blank",
            (filled / F.col("successes")).alias("fill_rate"),
        )
    )


def scores_by_genre_and_rating(results: DataFrame) -> DataFrame:
    """Compute mean film scores by genre and rating. A null in either column marks a subtotal.

    Each film also gets one row with a null genre, so subtotals across genres do not double-count
    films with several genres.
    """
    genres = F.coalesce(
        F.nullif(split_genres("genres"), F.array()), F.array(F.lit(NOT_AVAILABLE))
    )
    subtotal_key = F.lit(None).cast("string")
    exploded = (
        get_latest_films(results)
        .withColumn("genre", F.explode(F.array_append(genres, subtotal_key)))
        .withColumn(
            "rating",
            F.explode(F.array(fill_not_available(strip("rating")), subtotal_key)),
        )
        .select("genre", "rating", "id", "critic_value", "audience_value")
    )
    # An all-null row is not counted as a film, but guarantees a grand total row for empty input.
    null_row = results.sparkSession.range(1).select(subtotal_key.alias("genre"))
    return (
        exploded.unionByName(null_row, allowMissingColumns=True)
        .groupBy("genre", "rating")
        .agg(
            F.count("id").alias("films"),
            F.avg("critic_value").alias("mean_critic"),
            F.avg("audience_value").alias("mean_audience"),
            F.avg(F.col("audience_value") - F.col("critic_value")).alias("mean_gap"),
        )
    )


def best_films_per_genre(results: DataFrame, limit: int = 10) -> DataFrame:
    """Return each genre's top films, ranked by critic score, then audience score, then lowest id."""
    scored = get_latest_films(results).where(F.col("critic_value").isNotNull())
    columns = ["id", "movie_name", "critic_value", "audience_value"]
    exploded = scored.select(F.explode(known_genres("genres")).alias("genre"), *columns)
    sort_order = [
        F.desc("critic_value"),
        F.desc_nulls_last("audience_value"),
        F.asc("id"),
    ]
    top_films = top_n_per_key(exploded, ["genre"], sort_order, limit, row_id="id")
    return top_films.select("genre", F.col("position").alias("genre_rank"), *columns)


def sample_by_status(results: DataFrame, size: int = 50) -> DataFrame:
    """Take a stratified sample of `size` rows per status class, selected by a hash of the id.

    Sampling is deterministic, and a larger sample contains every smaller one.
    """
    classified = results.select(
        "id",
        status_class(F.col("status")).alias("status_class"),
        "movie_name",
        "status",
    )
    id_hash = F.sha2(F.col("id").cast("string"), 256)
    sample = top_n_per_key(classified, ["status_class"], [id_hash], size, row_id="id")
    class_counts = classified.groupBy("status_class").agg(
        F.count("*").alias("class_rows")
    )
    with_counts = sample.join(
        F.broadcast(class_counts), "status_class"
    )  # At most four classes.
    return with_counts.select(*classified.columns, "class_rows")


def compute_field_length_stats(results: DataFrame) -> DataFrame:
    """Compute the non-null count and the p50, p90, p99 and maximum length of each result field.

    Lengths have low cardinality, so their histogram is small and gives exact quantiles.
    """
    field_names = F.array(*map(F.lit, RESULT_FIELDS))
    lengths = F.posexplode(F.array(*map(utf16_length, RESULT_FIELDS))).alias(
        "place", "length"
    )
    window = Window.partitionBy("place")
    histogram = (
        results.select(lengths)
        .where(F.col("length").isNotNull())
        .groupBy("place", "length")
        .count()
        .withColumn(
            "share",
            F.sum("count").over(window.orderBy("length")) / F.sum("count").over(window),
        )
    )
    # Add one row per field so that fields with no values still appear in the result.
    field_indexes = results.sparkSession.range(
        len(RESULT_FIELDS), numPartitions=1
    ).toDF("place")
    return (
        histogram.unionByName(field_indexes, allowMissingColumns=True)
        .groupBy(F.get(field_names, F.col("place").cast("int")).alias("field_name"))
        .agg(
            F.zeroifnull(F.sum("count")).alias("value_count"),
            *(
                F.min(F.when(F.col("share") >= quantile, F.col("length"))).alias(name)
                for name, quantile in LENGTH_QUANTILES.items()
            ),
            F.max("length").alias("max_length"),
        )
    )
