"""Jobs that extract tables from stored pages, using each URL's latest fetch unless noted otherwise."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch import scratch
from reelmatch.operators import extraction
from reelmatch.profiles import STORED_SITE, SiteProfile
from reelmatch.schemas import FILM_FIELDS
from reelmatch.sinks.tables import publish
from reelmatch.sources.tables import read_table

# Example profile for article pages, showing that extraction is not specific to films.
ARTICLE_FIELDS = MappingProxyType(
    {
        "headline": ("article h1", "title"),
        "lead": ("p.summary", "article p"),
        "advert": ("div.ad",),
        "credit": ("footer",),
    }
)
ARTICLE_COUNTS = MappingProxyType({"paragraphs": "article p"})
MENU_ENTRY = "nav li"
MENU_LINKS = ("a[rel='bookmark']", "a")


def _read_latest_pages(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    return extraction.get_latest_pages(
        read_table(spark, data_dir, "site_pages"), prefix
    )


def extract_search_results(
    spark: SparkSession, data_dir: str, profile: SiteProfile = STORED_SITE
) -> DataFrame:
    """List every result on the search pages with its position, title, link and year."""
    pages = _read_latest_pages(spark, data_dir, profile.search_prefix)
    return extraction.parse_search_pages(pages, profile).select(
        "url", F.inline("results")
    )


def extract_result_attributes(
    spark: SparkSession, data_dir: str, profile: SiteProfile = STORED_SITE
) -> DataFrame:
    """List all attributes of every search result, to help locate missing release years."""
    pages = _read_latest_pages(spark, data_dir, profile.search_prefix)
    return extraction.result_attributes(pages, profile)


def extract_film_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    profile: SiteProfile = STORED_SITE,
) -> DataFrame:
    """Write the ten cleaned fields of every usable film page to the `film_records` table."""
    pages = extraction.get_latest_film_pages(
        read_table(spark, data_dir, "site_pages"), profile
    )
    films = extraction.film_records(pages, profile)
    path = f"{scratch.resolve_output_folder(spark, output_dir)}/film_records"
    return publish(films.select("url", *FILM_FIELDS), path)


def extract_ungated_film_records(
    spark: SparkSession, data_dir: str, profile: SiteProfile = STORED_SITE
) -> DataFrame:
    """Recover fields from film pages that lookups reject because the required gate element is missing."""
    pages = _read_latest_pages(spark, data_dir, profile.film_prefix)
    films = extraction.ungated_film_records(pages, profile)
    return films.select("url", *FILM_FIELDS, "filled_fields")


def extract_raw_film_fields(
    spark: SparkSession, data_dir: str, profile: SiteProfile = STORED_SITE
) -> DataFrame:
    """Extract each film page's raw scores, storyline and rating, with the selector that matched."""
    pages = _read_latest_pages(spark, data_dir, profile.film_prefix)
    fields = extraction.raw_film_fields(pages, profile)
    return fields.select("url", "field_name", "selector_no", "raw_value")


def extract_genre_links(
    spark: SparkSession, data_dir: str, profile: SiteProfile = STORED_SITE
) -> DataFrame:
    """List each film page's genre links in page order."""
    return extraction.genre_links(
        _read_latest_pages(spark, data_dir, profile.film_prefix), profile
    )


def extract_review_texts(
    spark: SparkSession, data_dir: str, profile: SiteProfile = STORED_SITE
) -> DataFrame:
    """Extract every critic review from the film pages, in any supported markup."""
    return extraction.review_texts(
        _read_latest_pages(spark, data_dir, profile.film_prefix), profile
    )


def extract_with_custom_profile(
    spark: SparkSession,
    data_dir: str,
    fields: Mapping[str, Sequence[str]] = ARTICLE_FIELDS,
    counts: Mapping[str, str] = ARTICLE_COUNTS,
) -> DataFrame:
    """Extract fields from every row of another site's `pages` table using custom selectors."""
    pages = read_table(spark, data_dir, "pages")
    return extraction.extract_custom_fields(
        pages.select("page_id", "html"), fields, counts
    )


def extract_custom_link_records(
    spark: SparkSession,
    data_dir: str,
    record: str = MENU_ENTRY,
    links: Sequence[str] = MENU_LINKS,
) -> DataFrame:
    """Extract repeated records and their absolute links from every row of the `pages` table."""
    pages = read_table(spark, data_dir, "pages")
    return extraction.extract_link_records(pages, record, links).drop("url")
