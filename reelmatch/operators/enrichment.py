"""Enrich requests with film details, producing one row per request regardless of outcome.

    distinct names -> search results -> newest exact match -> film details -> join to requests

Only the search pages for requested names and the film pages of the best matches are parsed.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.functions.films import status_text
from reelmatch.operators.extraction import get_latest_pages
from reelmatch.operators.keyed import lookup_join
from reelmatch.operators.matching import (
    aggregate_by_name,
    join_to_requests,
    with_matches,
)
from reelmatch.operators.sites import FetchedSite, Site
from reelmatch.schemas import FILM_FIELDS, NOT_AVAILABLE, OUTCOMES
from reelmatch.scratch import materialize, replace_materialized
from reelmatch.validation import require_columns


def failure_outcome() -> Column:
    """Return the outcome to report if no film is found, based on `shortlist` and `matches`."""
    return (
        F.when(F.col("shortlist").isNull(), "search_failed")
        .when(F.size("matches") == 0, "no_match")
        .otherwise("detail_failed")
    )


def result_columns(outcome: Column) -> list[Column]:
    """Return the ten film fields with defaults, `status` and `outcome` ('invalid_request' if null)."""
    outcome = F.coalesce(outcome, F.lit("invalid_request"))
    fields = [
        F.coalesce(field, F.lit(NOT_AVAILABLE)).alias(field) for field in FILM_FIELDS
    ]
    return [
        *fields,
        status_text(outcome, F.col("movie_name")).alias("status"),
        outcome.alias("outcome"),
    ]


def look_up_names(names: DataFrame, site: Site) -> DataFrame:
    """Add the best match's `detail_url`, nullable film fields and `outcome` to `aggregate_by_name` output."""
    names = materialize(names)
    best_matches = replace_materialized(
        names,
        with_matches(names, site.searches(names.select("search_url"))).select(
            *names.columns,
            F.get("matches.detail_url", 0).alias("detail_url"),
            failure_outcome().alias("outcome"),
        ),
    )
    films = site.films(best_matches.select("detail_url")).withColumn(
        "_found", F.lit("success")
    )
    return (
        lookup_join(best_matches, films, "detail_url", spread_by="movie_name")
        .withColumn("outcome", F.coalesce("_found", "outcome"))
        .drop("_found")
    )


def enrich(requests: DataFrame, site: Site, row_id: str = "request_id") -> DataFrame:
    """Add the ten film fields, `status` and `outcome` to each request.

    `outcome` is the first that applies: 'invalid_request' (null name), 'search_failed', 'no_match',
    'detail_failed' (the best match has no usable page; other matches are not tried), or 'success'.
    Film fields are 'N/A' for failed lookups. `row_id` is the column that uniquely identifies a request.
    """
    require_columns(requests, [row_id, "movie_name"], "the requests")
    names = aggregate_by_name(requests, site.profile).drop("requests")
    results = look_up_names(names, site).select("movie_name", *FILM_FIELDS, "outcome")
    return join_to_requests(requests, results, row_id=row_id).select(
        *requests.columns, *result_columns(F.col("outcome"))
    )


def enrich_with_changes(
    requests: DataFrame, site: Site, update_site: Callable[[], None]
) -> DataFrame:
    """Enrich requests after calling `update_site`, adding `earlier_outcome` and a `changed` flag.

    `changed` is true if any result field differs from before the update. The two lookups are
    compared per distinct name, so the requests are joined only once.
    """
    names = materialize(aggregate_by_name(requests, site.profile).drop("requests"))
    result_struct = F.struct(*result_columns(F.col("outcome")))
    previous = look_up_names(names, site).select(
        "movie_name", result_struct.alias("earlier")
    )
    update_site()
    results = (
        look_up_names(names, site)
        .join(previous, "movie_name")
        .withColumn("changed", result_struct != F.col("earlier"))
    )
    results = results.selectExpr(
        "movie_name", *FILM_FIELDS, "outcome", "earlier.outcome AS earlier", "changed"
    )
    return join_to_requests(requests, results).select(
        *requests.columns,
        *result_columns(F.col("outcome")),
        F.coalesce("earlier", F.lit("invalid_request")).alias("earlier_outcome"),
        F.coalesce("changed", F.lit(False)).alias("changed"),
    )


def summarize_run_outcomes(requests: DataFrame, site: Site) -> DataFrame:
    """Count lookup outcomes per run and append a grand total row with a null `run_id`."""
    results = look_up_names(aggregate_by_name(requests, site.profile), site)
    outcome = F.coalesce("outcome", F.lit("invalid_request"))
    per_run = (
        join_to_requests(requests, results.select("movie_name", "outcome"))
        .groupBy("run_id")
        .agg(
            F.count("*").alias("requests"),
            *(F.count_if(outcome == o).alias(o) for o in OUTCOMES),
        )
    )
    total = per_run.agg(
        *(F.zeroifnull(F.sum(c)).alias(c) for c in ("requests", *OUTCOMES))
    )
    return per_run.unionByName(total, allowMissingColumns=True).withColumn(
        "success_share", F.try_divide("success", "requests")
    )


def build_fetch_backlog(requests: DataFrame, site: FetchedSite) -> DataFrame:
    """Return the missing, moved or unusable pages behind failed lookups, with blocked request counts."""
    first_requested_at = F.min("requested_at").alias("first_requested_at")
    results = look_up_names(
        aggregate_by_name(requests, site.profile, first_requested_at), site
    )
    search_failed = F.col("outcome") == "search_failed"
    detail_failed = F.col("outcome") == "detail_failed"
    url = F.when(search_failed, F.col("search_url")).when(
        detail_failed, F.col("detail_url")
    )
    page_kind = F.when(search_failed, "search").otherwise("film")
    backlog = (
        results.groupBy(url.alias("url"), page_kind.alias("page_kind"))
        .agg(
            F.sum("requests").alias("waiting_requests"),
            F.min("first_requested_at").alias("first_requested_at"),
        )
        .where(F.col("url").isNotNull())
    )
    reason = (
        F.when(F.col("page_id").isNull(), "missing")
        .when(F.col("redirect_url").isNotNull(), "moved")
        .otherwise("unusable")
    )
    return backlog.join(get_latest_pages(site.fetches), "url", "left").select(
        "url",
        "page_kind",
        reason.alias("reason"),
        "waiting_requests",
        "first_requested_at",
    )


def find_stale_films(
    requests: DataFrame, site: FetchedSite, max_age: timedelta
) -> DataFrame:
    """Return film pages that serve requests made more than `max_age` after the page was fetched.

    These lookups succeed, so the pages are not in the fetch backlog, but their scores may be outdated.
    """
    results = look_up_names(aggregate_by_name(requests, site.profile), site)
    successful = results.where(F.col("outcome") == "success")
    successful = materialize(
        successful.select("movie_name", F.col("detail_url").alias("url"))
    )
    fetch_times = get_latest_pages(site.fetches).select("url", "fetched_at")
    with_fetch_times = lookup_join(
        successful, fetch_times, "url", "inner", spread_by="movie_name"
    )
    is_stale = F.col("requested_at") > F.col("fetched_at") + max_age
    return (
        join_to_requests(requests, with_fetch_times, "inner")
        .groupBy("url", "fetched_at")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_stale).alias("stale_requests"),
            F.max("requested_at").alias("last_requested_at"),
        )
        .where(F.col("stale_requests") > 0)
    )
