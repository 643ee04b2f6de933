"""Film-level jobs over captured film details and search listings."""

from pyspark.sql import DataFrame, SparkSession

from reelmatch.operators import cleaning, history, links
from reelmatch.schemas import REVIEW_FIELDS, SINGLE_FIELDS
from reelmatch.sources.tables import read_table


def clean_film_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the scores, storyline, rating and genres of each film's latest capture for storage."""
    latest_details = cleaning.get_latest_details(
        read_table(spark, data_dir, "film_details")
    )
    films = cleaning.mask_invalid_pages(cleaning.with_film_fields(latest_details))
    return films.select("detail_url", "gate_passed", *SINGLE_FIELDS, "genres")


def fill_review_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each usable film's five reviews from its primary and fallback lists."""
    latest_details = cleaning.get_latest_details(
        read_table(spark, data_dir, "film_details")
    )
    films = cleaning.with_film_fields(latest_details.where("gate_passed"))
    return films.select("detail_url", *REVIEW_FIELDS, "from_primary", "from_fallback")


def film_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each film's critic and audience scores."""
    return history.build_score_history(read_table(spark, data_dir, "film_details"))


def group_title_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group films that are easily confused because of shared or changed titles."""
    return links.title_alias_groups(read_table(spark, data_dir, "search_candidates"))
