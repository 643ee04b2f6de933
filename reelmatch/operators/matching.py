"""Match requested titles to their search results and report match diagnostics.

Names repeat heavily, so results are computed once per distinct name and then joined back to the
requests with `join_to_requests`.
"""

from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.functions.text import title_key
from reelmatch.functions.urls import search_url
from reelmatch.operators import shortlists
from reelmatch.operators.cleaning import get_latest_details
from reelmatch.operators.costly import with_column_evaluated_once
from reelmatch.operators.keyed import lookup_join
from reelmatch.profiles import CAPTURED_SITE, SearchProfile
from reelmatch.schemas import CAPTURE_ORDER


def aggregate_by_name(
    requests: DataFrame, profile: SearchProfile, *extra_aggs: Column
) -> DataFrame:
    """Return one row per non-null `movie_name` with its `search_url`, `title_key` and `requests` count.

    `extra_aggs` are additional aggregates over each name's requests.
    """
    return (
        requests.where(F.col("movie_name").isNotNull())
        .groupBy("movie_name")
        .agg(F.count("*").alias("requests"), *extra_aggs)
        .withColumns(
            {
                "search_url": search_url("movie_name", profile.search_prefix),
                "title_key": title_key("movie_name"),
            }
        )
    )


def with_matches(names: DataFrame, searches: DataFrame) -> DataFrame:
    """Add each name's `shortlist` (null without a search) and its `matches`, best first."""
    matches = shortlists.exact_matches("shortlist", F.col("title_key"))
    return with_column_evaluated_once(
        names.join(searches, "search_url", "left"), "matches", matches
    )


def join_to_requests(
    requests: DataFrame,
    results_by_name: DataFrame,
    how: str = "left",
    row_id: str = "request_id",
) -> DataFrame:
    """Join per-name results to the requests, salting frequent names to avoid skew."""
    return lookup_join(requests, results_by_name, "movie_name", how, spread_by=row_id)


def _match_names(
    requests: DataFrame, candidates: DataFrame, profile: SearchProfile
) -> DataFrame:
    searches = shortlists.from_latest_captures(candidates, profile)
    return with_matches(aggregate_by_name(requests, profile), searches)


def find_exact_matches(
    requests: DataFrame, candidates: DataFrame, profile: SearchProfile = CAPTURED_SITE
) -> DataFrame:
    """Return one row per request and exact title match in that request's search shortlist."""
    names = _match_names(requests, candidates, profile).select("movie_name", "matches")
    matched = join_to_requests(requests, names.where(F.size("matches") > 0), "inner")
    return matched.select("request_id", F.inline("matches")).drop("film_rank")


def find_best_matches(
    requests: DataFrame, candidates: DataFrame, profile: SearchProfile = CAPTURED_SITE
) -> DataFrame:
    """Return one row per request with its best-matching film, or nulls if unmatched."""
    names = _match_names(requests, candidates, profile)
    best_matches = names.select("movie_name", F.get("matches", 0).alias("winner"))
    return (
        join_to_requests(requests, best_matches)
        .select("request_id", "movie_name", "winner.*")
        .drop("film_rank")
    )


def count_matches(
    requests: DataFrame, candidates: DataFrame, profile: SearchProfile = CAPTURED_SITE
) -> DataFrame:
    """Count the results each request's lookup examined, skipped for a missing title, and matched."""
    counts = {
        "examined": F.size("shortlist"),
        "skipped": F.size(F.filter("shortlist", lambda film: film["title"].isNull())),
        "exact_matches": F.size("matches"),
    }
    names = _match_names(requests, candidates, profile).where(
        F.col("shortlist").isNotNull()
    )
    return join_to_requests(
        requests, names.withColumns(counts).select("movie_name", *counts)
    ).select(
        "request_id",
        F.col("examined").isNotNull().alias("searched"),
        *(F.zeroifnull(count_col).alias(count_col) for count_col in counts),
    )


def find_unmatched_requests(
    requests: DataFrame, candidates: DataFrame, profile: SearchProfile = CAPTURED_SITE
) -> DataFrame:
    """Return the requests without an exact match, each with a `reason`.

    'null_name' and 'no_search' have no search results. 'beyond_limit' means the film ranks outside
    the result limit, and 'other_media' means the title is listed but not as a film; for both,
    `result_rank` gives its position. Otherwise the reason is 'not_listed'.
    """
    candidates = shortlists.to_minimal_listings(candidates, profile)
    is_film = F.col("media_type").eqNullSafe(profile.media_type)
    sort_key = F.struct(*CAPTURE_ORDER, is_film, -F.col("result_rank").cast("bigint"))
    listing = F.struct(*CAPTURE_ORDER, is_film.alias("is_film"), "result_rank")
    best_listings = (
        candidates.where(F.col("title").isNotNull())
        .groupBy("search_url", title_key("title").alias("title_key"))
        .agg(F.max_by(listing, sort_key).alias("place"))
    )
    # Compare captures after the join so that it can reuse the partitioning from the aggregation.
    is_latest_capture = reduce(
        and_, (F.col("place")[name] == F.col(name) for name in CAPTURE_ORDER)
    )
    reason = (
        F.when(~F.col("searched"), "no_search")
        .when(F.col("place.is_film"), "beyond_limit")
        .when(~F.col("place.is_film"), "other_media")
        .otherwise("not_listed")
    )
    unmatched_names = (
        _match_names(requests, candidates, profile)
        .where(F.size("matches") == 0)
        .withColumn("searched", F.col("shortlist").isNotNull())
        .join(best_listings, ["search_url", "title_key"], "left")
        .withColumn("place", F.when(is_latest_capture, F.col("place")))
        .select("movie_name", reason.alias("reason"), "place.result_rank")
    )
    reason = F.when(F.col("movie_name").isNull(), "null_name").otherwise(
        F.col("reason")
    )
    return (
        join_to_requests(requests, unmatched_names)
        .select("request_id", "movie_name", reason.alias("reason"), "result_rank")
        .where(F.col("reason").isNotNull())
    )


def ambiguous_titles(
    requests: DataFrame, candidates: DataFrame, profile: SearchProfile = CAPTURED_SITE
) -> DataFrame:
    """Return the names that match multiple films, and whether year or rank determined the best match."""
    best_match = F.get("matches", 0)
    has_year_tie = F.exists(
        "matches",
        lambda film: (film["release_year"] == best_match["release_year"])
        & ~film["detail_url"].eqNullSafe(best_match["detail_url"]),
    )
    return (
        _match_names(requests, candidates, profile)
        .select(
            "movie_name",
            "requests",
            F.size(F.array_distinct(F.array_compact("matches.detail_url"))).alias(
                "films"
            ),
            F.sort_array(F.array_distinct("matches.release_year"), False).alias(
                "release_years"
            ),
            best_match["detail_url"].alias("winner_url"),
            F.when(has_year_tie, "rank").otherwise("year").alias("decided_by"),
        )
        .where(F.col("films") > 1)
    )


def find_nearest_titles(
    requests: DataFrame, candidates: DataFrame, profile: SearchProfile = CAPTURED_SITE
) -> DataFrame:
    """For each unmatched name, return the title in its shortlist with the smallest edit distance."""

    def with_sort_key(film: Column) -> Column:
        return F.struct(
            F.levenshtein(F.lower(film["title"]), "title_key").alias("edit_distance"),
            -film["release_year"],
            film["result_rank"],
            film.alias("film"),
        )

    titled_films = F.filter("shortlist", lambda film: film["title"] != "")
    unmatched = _match_names(requests, candidates, profile).where(
        F.size("matches") == 0
    )
    return (
        with_column_evaluated_once(
            unmatched, "closest", F.array_min(F.transform(titled_films, with_sort_key))
        )
        .where(F.col("closest").isNotNull())
        .select(
            "movie_name",
            "requests",
            F.col("closest.film.title").alias("suggested_title"),
            "closest.film.detail_url",
            "closest.edit_distance",
        )
    )


def result_limit_effects(
    requests: DataFrame,
    candidates: DataFrame,
    max_limit: int = 30,
    profile: SearchProfile = CAPTURED_SITE,
) -> DataFrame:
    """For each limit up to `max_limit`, count `matched` requests and changes from the profile's limit.

    Names whose matches have the same ranks behave identically at every limit, so they are
    pre-aggregated before the limits are evaluated.
    """
    max_limit_profile = replace(
        profile, result_limit=max(max_limit, profile.result_limit)
    )
    rank_patterns = (
        _match_names(requests, candidates, max_limit_profile)
        .groupBy(F.col("matches.film_rank").alias("places"))
        .agg(F.sum("requests").alias("requests"))
    )
    limits = F.explode(F.sequence(F.lit(1), F.lit(max_limit))).alias("result_limit")
    # The union keeps every limit in the result when there are no requests.
    scenarios = rank_patterns.select("*", limits).unionByName(
        requests.sparkSession.range(1).select(limits), allowMissingColumns=True
    )

    def best_match_rank(limit: Column | int) -> Column:
        return F.get(F.filter("places", lambda rank: rank <= limit), 0)

    scenario_rank = best_match_rank(F.col("result_limit"))
    baseline_rank = best_match_rank(profile.result_limit)
    effects = {
        "matched": scenario_rank.isNotNull(),
        "gained": scenario_rank.isNotNull() & baseline_rank.isNull(),
        "lost": scenario_rank.isNull() & baseline_rank.isNotNull(),
        "changed": scenario_rank != baseline_rank,
    }
    return scenarios.groupBy("result_limit").agg(
        *(
            F.sum(F.when(condition, F.col("requests")).otherwise(0)).alias(effect)
            for effect, condition in effects.items()
        )
    )


def find_fallback_matches(
    requests: DataFrame,
    candidates: DataFrame,
    details: DataFrame,
    profile: SearchProfile = CAPTURED_SITE,
) -> DataFrame:
    """For each request whose best match has no usable page, return the next match that has one, if any."""
    attempts = _match_names(requests, candidates, profile).select(
        "movie_name", F.posexplode("matches").alias("index", "film")
    )
    attempts = attempts.select(
        "movie_name",
        (F.col("index") + 1).alias("attempt_no"),
        "film.detail_url",
        "film.release_year",
    )
    page_validity = get_latest_details(details).select("detail_url", "gate_passed")
    usable_match = F.when(
        F.col("gate_passed"), F.struct("attempt_no", "detail_url", "release_year")
    )
    fallbacks = (
        lookup_join(
            attempts,
            page_validity,
            "detail_url",
            spread_by="movie_name",
            sized_like=candidates,
        )
        .groupBy("movie_name")
        .agg(
            F.max("attempt_no").alias("exact_matches"),
            F.min(usable_match).alias("first_usable"),
        )
        .where(~F.col("first_usable.attempt_no").eqNullSafe(1))
    )
    return join_to_requests(requests, fallbacks, "inner").select(
        "request_id", "exact_matches", "first_usable.*"
    )


def aggregate_by_search_url(requests: DataFrame, profile: SearchProfile) -> DataFrame:
    """Return one row per requested search URL with its request statistics."""
    request_stats = (
        aggregate_by_name(
            requests, profile, F.min("request_id").alias("first_request_id")
        )
        .groupBy("search_url")
        .agg(
            F.sum("requests").alias("requests"),
            F.min("first_request_id").alias("first_request_id"),
            F.sort_array(F.collect_set("title_key")).alias("title_keys"),
        )
    )
    url = search_url("movie_name", profile.search_prefix).alias("search_url")
    run_counts = requests.groupBy(url).agg(F.count_distinct("run_id").alias("runs"))
    return request_stats.join(run_counts, "search_url").select(
        "search_url", "requests", "runs", "first_request_id", "title_keys"
    )
