"""Clean raw film details, scraped by a browser or parsed from a stored page, for storage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.functions.films import (
    clean_genres,
    first_reviews,
    join_genres,
    fill_reviews_from_fallback,
)
from reelmatch.functions.text import clean_text, fill_not_available
from reelmatch.operators.keyed import newest
from reelmatch.schemas import (
    FILM_FIELDS,
    NOT_AVAILABLE,
    DETAIL_ORDER,
    REVIEW_FIELDS,
    SINGLE_FIELDS,
)


def get_latest_details(details: DataFrame) -> DataFrame:
    """Return the latest `film_details` row per film, with the column names `with_film_fields` expects."""
    return (
        newest(details, ["detail_url"], DETAIL_ORDER)
        .withColumnRenamed("critic_score", "tomatometer_score")
        .withColumn("gate_passed", F.col("gate_ok").eqNullSafe(True))
    )


def with_film_fields(
    raw_details: DataFrame,
    review_limit: int = len(REVIEW_FIELDS),
    entities: Column | None = None,
) -> DataFrame:
    """Replace raw details with the ten cleaned film fields, filling missing values with 'N/A'.

    `raw_details` has the two scores, `storyline` and `rating` as strings, and the arrays `genres`,
    `primary_reviews` and `fallback_reviews`. The added `from_primary` and `from_fallback` columns
    count the reviews from each source. Reviews are selected before cleaning, so two review columns
    may end up equal, and a review that is empty after cleaning keeps its position as 'N/A'.
    `entities` is passed to `clean_text`.
    """
    with_reviews = raw_details.withColumn(
        "_primary", first_reviews("primary_reviews", review_limit)
    ).withColumn(
        "_reviews",
        fill_reviews_from_fallback("_primary", "fallback_reviews", review_limit),
    )
    cleaned = {
        **{field: clean_text(field, entities) for field in SINGLE_FIELDS},
        "genres": clean_genres(join_genres("genres"), entities),
        **{
            field: clean_text(F.get("_reviews", index), entities)
            for index, field in enumerate(REVIEW_FIELDS)
        },
    }
    return with_reviews.withColumns(
        {
            **{field: fill_not_available(value) for field, value in cleaned.items()},
            "from_primary": F.size("_primary"),
            "from_fallback": F.size("_reviews") - F.size("_primary"),
        }
    ).drop("_primary", "_reviews", "primary_reviews", "fallback_reviews")


def mask_invalid_pages(films: DataFrame) -> DataFrame:
    """Set all film fields to 'N/A' for pages that are missing the required gate element."""
    is_valid = F.col("gate_passed")
    return films.withColumns(
        {
            field: F.when(is_valid, F.col(field)).otherwise(NOT_AVAILABLE)
            for field in FILM_FIELDS
        }
    )
