"""Compact page extracts that hold everything a lookup needs from a fetch, replacing its HTML.

Unusable fetches keep their rows too, because they still supersede earlier fetches of the same URL.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.operators.extraction import with_film
from reelmatch.operators.shortlists import with_shortlist
from reelmatch.profiles import STORED_SITE, SiteProfile
from reelmatch.schemas import FILM_FIELDS, string_columns_ddl

SHORTLIST_TYPE = "array<struct<result_rank int, title string, detail_url string, release_year bigint, film_rank int>>"
FILM_TYPE = f"struct<{string_columns_ddl(FILM_FIELDS)}>"


def build_page_extracts(
    fetches: DataFrame, profile: SiteProfile = STORED_SITE
) -> DataFrame:
    """Replace each fetch's `html` with `film` and `shortlist` columns.

    `film` is extracted regardless of URL, because a film link can point to any URL.
    """
    search_html = F.when(F.col("url").startswith(profile.search_prefix), F.col("html"))
    films = with_film(fetches.withColumn("search_html", search_html), profile)
    return with_shortlist(films.withColumnRenamed("search_html", "html"), profile)
