"""Point-in-time lookups: enrich each request from the latest pages fetched as of its request time.

A version is one fetch without its HTML, following `VERSION_SCHEMA`: the page kind (`SEARCH` or
`FILM`), its `url`, the fetch `time` in microseconds, the fetch `id`, and the extracted data as JSON in
`content`. An unusable page has null `content` but still supersedes earlier versions.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.functions.text import title_key
from reelmatch.functions.times import epoch_micros
from reelmatch.functions.urls import search_url
from reelmatch.operators import shortlists
from reelmatch.operators.costly import repartition_across_cores
from reelmatch.operators.enrichment import failure_outcome, result_columns
from reelmatch.operators.extraction import with_film
from reelmatch.operators.extracts import FILM_TYPE, SHORTLIST_TYPE
from reelmatch.operators.keyed import bloom_prefilter
from reelmatch.operators.ordered import as_of_join
from reelmatch.operators.tallies import KeyTally
from reelmatch.profiles import STORED_SITE, SiteProfile
from reelmatch.schemas import FETCH_ORDER, RESULT_FIELDS, string_columns_ddl
from reelmatch.scratch import keeps_only_result, materialize
from reelmatch.validation import require_columns

SEARCH, FILM = "search", "film"
VERSION_SCHEMA = "kind string, url string, time bigint, id bigint, content string"
LOOKUP_RESULT_SCHEMA = f"request_id bigint, {string_columns_ddl(RESULT_FIELDS)}, outcome string, search_page_id bigint, film_page_id bigint"

# Takes a page kind and rows with a `url` and `time`; returns at least the versions of that kind current at those times.
VersionSource = Callable[[str, DataFrame], DataFrame]


@keeps_only_result
def replay(
    requests: DataFrame, fetches: DataFrame, profile: SiteProfile = STORED_SITE
) -> DataFrame:
    """Run `enrich_as_of` against an archive of fetches.

    Requests are matched to fetches using only URLs and timestamps. Only the matched fetches are parsed,
    in the scan stage, so a large archive's HTML is never shuffled.
    """
    require_columns(
        requests, ["request_id", "requested_at", "movie_name"], "the requests"
    )
    require_columns(fetches, ["url", *FETCH_ORDER, "html"], "the pages")
    fetch_index = fetches.select(
        "url", epoch_micros("fetched_at").alias("time"), F.col("page_id").alias("id")
    )

    def parse_versions(kind: str, lookups: DataFrame) -> DataFrame:
        joined = _with_page_as_of(
            lookups.select("request_id", "url", "time"), fetch_index
        )
        pages = bloom_prefilter(
            repartition_across_cores(fetches),
            "page_id",
            materialize(joined.select("page.id").distinct()),
        )
        if kind == SEARCH:
            return materialize(
                to_search_versions(shortlists.with_shortlist(pages, profile), profile)
            )
        return materialize(to_film_versions(with_film(pages, profile)))

    return enrich_as_of(to_timed_requests(requests, profile), parse_versions)


def to_timed_requests(requests: DataFrame, profile: SiteProfile) -> DataFrame:
    """Select each request's `request_id`, `movie_name`, `time` in microseconds and search `url`."""
    url = search_url("movie_name", profile.search_prefix)
    return requests.select(
        "request_id",
        "movie_name",
        epoch_micros("requested_at").alias("time"),
        url.alias("url"),
    )


def to_search_versions(extracts: DataFrame, profile: SiteProfile) -> DataFrame:
    """Convert fetches with a `shortlist` to versions, keeping only films that can match the search term."""
    filtered = shortlists.filter_possible_matches(
        extracts.withColumnRenamed("url", "search_url"), profile
    )
    return _versions(
        filtered.withColumnRenamed("search_url", "url"), SEARCH, "shortlist"
    )


def to_film_versions(extracts: DataFrame) -> DataFrame:
    """Convert fetches with a `film` column to versions."""
    return _versions(extracts, FILM, "film")


def enrich_as_of(
    requests: DataFrame,
    get_versions: VersionSource,
    request_tally: KeyTally | None = None,
    version_tally: KeyTally | None = None,
) -> DataFrame:
    """Return one `LOOKUP_RESULT_SCHEMA` row for each request from `to_timed_requests`.

    `search_page_id` and `film_page_id` identify the matched fetches, usable or not, and are null if
    the page had not been fetched yet. A fetch at exactly the request time is included.

    If URL counts are given for the requests (`request_tally`) and all versions (`version_tally`), the joins
    need not scan their inputs to measure skew, unless a URL too large for one task has many versions.
    """

    def join_page(
        lookups: DataFrame, kind: str, url_tally: KeyTally | None
    ) -> DataFrame:
        hot_keys = (
            url_tally.hot_keys(version_tally) if url_tally and version_tally else None
        )
        joined = _with_page_as_of(
            lookups,
            get_versions(kind, lookups).select("url", "time", "id", "content"),
            hot_keys,
        )
        return joined.select(
            *lookups.columns, F.col("page.id").alias(f"{kind}_page_id"), "page.content"
        )

    searches = join_page(requests, SEARCH, request_tally).withColumn(
        "shortlist", F.from_json("content", SHORTLIST_TYPE)
    )
    matched = searches.withColumn(
        "matches", shortlists.exact_matches("shortlist", title_key("movie_name"))
    )
    best_matches = matched.withColumns(
        {"url": F.get("matches.detail_url", 0), "failure": failure_outcome()}
    )
    film_url_tally = KeyTally(
        best_matches.drop("content", "shortlist", "matches"), F.col("url")
    )
    best_matches = materialize(film_url_tally.rows)

    enriched = join_page(best_matches, FILM, film_url_tally).withColumn(
        "film", F.from_json("content", FILM_TYPE)
    )
    outcome = F.when(F.isnotnull("content"), "success").when(
        F.isnotnull("movie_name"), F.col("failure")
    )
    columns = [
        "request_id",
        "movie_name",
        *result_columns(outcome),
        "search_page_id",
        "film_page_id",
    ]
    return enriched.select("*", "film.*").select(columns)


def _versions(extracts: DataFrame, kind: str, content_col: str) -> DataFrame:
    columns = (
        F.lit(kind),
        "url",
        epoch_micros("fetched_at"),
        "page_id",
        F.to_json(content_col),
    )
    return extracts.select(*columns).toDF("kind", "url", "time", "id", "content")


def _with_page_as_of(
    requests: DataFrame, versions: DataFrame, hot_keys: Mapping[int, int] | None = None
) -> DataFrame:
    time = F.col("time")
    return as_of_join(
        requests,
        versions,
        "url",
        (time, F.col("request_id")),
        (time, F.col("id")),
        "page",
        hot_keys,
    )
