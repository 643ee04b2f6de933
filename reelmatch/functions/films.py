"""Column expressions for film years, scores, genres, reviews and lookup statuses."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmatch import schemas
from reelmatch.functions.text import clean_text, strip, strip_items

YEAR_FLOOR = 1900
MAX_SCORE = 100


def year_from_attributes(attrs: Column, attr_names: Sequence[str]) -> Column:
    """Return the year from the first listed attribute that is all ASCII digits and above 1900, or null."""

    def parse_year(attr_name: str) -> Column:
        text = F.try_element_at(attrs, F.lit(attr_name))
        year = text.try_cast("bigint")
        return F.when(text.rlike(r"\A[0-9]+\z") & (year > YEAR_FLOOR), year)

    return F.coalesce(*map(parse_year, attr_names), F.lit(None).cast("bigint"))


def year_from_text(text: Column | str) -> Column:
    """Parse the first four consecutive ASCII digits as a year, with no range check. Defaults to 0."""
    return F.zeroifnull(F.regexp_substr(text, F.lit("[0-9]{4}")).cast("bigint"))


def release_year(attrs: Column, year_text: Column, attr_names: Sequence[str]) -> Column:
    """Return a search result's year from its attributes, falling back to the displayed text, then 0."""
    return F.coalesce(
        year_from_attributes(attrs, attr_names), year_from_text(year_text)
    )


def score_value(text: Column | str) -> Column:
    """Parse a score such as ' 83% ' as an integer. Return null for '--', '7.5/10' or values above 100."""
    score = F.regexp_substr(strip(text), F.lit(r"\A[0-9]{1,3}(?=%?\z)")).cast("int")
    return F.when(score <= MAX_SCORE, score)


def join_genres(genres: Column | str) -> Column:
    """Join trimmed genres with commas in document order, keeping empty and duplicate values."""
    return F.array_join(strip_items(genres), ", ")


def clean_genres(genres: Column | str, entities: Column | None = None) -> Column:
    """Clean a genre string, replacing slashes with commas and trimming leading and trailing commas.

    The string is cleaned as a whole, not per item, so 'Drama/, Crime' becomes 'Drama, , Crime'.
    """
    comma_separated = F.trim(
        F.regexp_replace(clean_text(genres, entities), " ?/ ?", ", ")
    )
    return F.regexp_replace(F.btrim(comma_separated, F.lit(",")), r", *\z", "")


def split_genres(genres: Column | str) -> Column:
    """Split a comma-separated genre string into distinct, trimmed, non-empty values."""
    return F.array_distinct(F.array_remove(strip_items(F.split(genres, ",")), ""))


def known_genres(genres: Column | str) -> Column:
    """Return the result of `split_genres` without the 'N/A' placeholder."""
    return F.array_remove(split_genres(genres), schemas.NOT_AVAILABLE)


def first_reviews(reviews: Column | str, limit: int) -> Column:
    """Take the first `limit` reviews, then trim them and drop empty ones. Duplicates are kept."""
    return F.array_remove(strip_items(F.slice(reviews, 1, limit)), "")


def fill_reviews_from_fallback(
    reviews: Column | str, fallback: Column | str, limit: int
) -> Column:
    """Fill `reviews` up to `limit` with distinct, non-empty fallback reviews that are not already present."""
    new_reviews = F.array_except(F.array_remove(strip_items(fallback), ""), reviews)
    return F.slice(F.concat(reviews, new_reviews), 1, limit)


def status_text(outcome: Column, title: Column) -> Column:
    """Map the outcome of a lookup for `title` to its stored status message."""
    return (
        F.when(outcome == "success", schemas.STATUS_SUCCESS)
        .when(outcome == "detail_failed", schemas.STATUS_DETAIL_FAILED)
        .when(outcome == "no_match", F.format_string(schemas.STATUS_NO_MATCH, title))
        .when(outcome == "search_failed", schemas.STATUS_SEARCH_FAILED)
        .otherwise(schemas.STATUS_INVALID_REQUEST)
    )


def status_class(status: Column) -> Column:
    """Classify a stored status message as 'success', 'detail_failed', 'no_match' or 'other'."""
    return (
        F.when(status == schemas.STATUS_SUCCESS, "success")
        .when(status == schemas.STATUS_DETAIL_FAILED, "detail_failed")
        .when(status.startswith(schemas.STATUS_NO_MATCH_PREFIX), "no_match")
        .otherwise("other")
    )
