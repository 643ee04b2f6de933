"""Change history for pages, scores, best matches and stored results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.functions.films import score_value
from reelmatch.functions.text import title_key
from reelmatch.functions.urls import search_url
from reelmatch.operators import shortlists
from reelmatch.operators.costly import with_column_evaluated_once
from reelmatch.operators.keyed import lookup_join
from reelmatch.operators.matching import aggregate_by_name
from reelmatch.operators.ordered import (
    as_of_join,
    order_within_keys,
    with_island_number,
)
from reelmatch.operators.results import filter_successful_lookups
from reelmatch.profiles import CAPTURED_SITE, SearchProfile
from reelmatch.schemas import CAPTURE_ORDER, FETCH_ORDER, FILM_FIELDS, DETAIL_ORDER
from reelmatch.scratch import materialize


def find_changed_snapshots(fetches: DataFrame) -> DataFrame:
    """Return the fetches where a URL's response changed, with `last_fetched_at` and a `fetches` count.

    Responses are compared by status, redirect and SHA-256 of the HTML to avoid sorting full pages.
    """
    response_cols = ["http_status", "redirect_url", "digest"]
    digests = fetches.withColumn("digest", F.unhex(F.sha2("html", 256)))
    deduplicated = materialize(
        digests.select("url", *FETCH_ORDER, *response_cols).distinct()
    )
    islands = (
        with_island_number(deduplicated, ["url"], FETCH_ORDER, response_cols)
        .groupBy("url", "stretch_no")
        .agg(
            F.max(F.when(F.col("starts_stretch"), F.col("page_id"))).alias("page_id"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.count("*").alias("fetches"),
        )
        .drop("url", "stretch_no")
    )
    return fetches.dropDuplicates(["page_id"]).join(islands, "page_id")


def build_score_history(details: DataFrame) -> DataFrame:
    """Return one row per period of unchanged critic and audience scores for each film (SCD Type 2)."""
    score_cols = ["critic_value", "audience_value"]
    snapshots = details.where("gate_ok").select(
        "detail_url",
        *DETAIL_ORDER,
        score_value("critic_score").alias("critic_value"),
        score_value("audience_score").alias("audience_value"),
    )
    numbered = with_island_number(
        snapshots.distinct(),
        ["detail_url"],
        DETAIL_ORDER,
        score_cols,
        sized_like=snapshots,
    )

    # Also assign each version's first snapshot to the previous version, to set its `valid_to`.
    island_no = F.col("stretch_no")
    closes_previous = F.col("starts_stretch") & (island_no > 1)
    versions = F.when(closes_previous, F.array(island_no, island_no - 1)).otherwise(
        F.array(island_no)
    )
    in_version = F.col("version_no") == island_no
    return (
        numbered.withColumn("version_no", F.explode(versions.cast("array<int>")))
        .groupBy("detail_url", "version_no")
        .agg(
            *(
                F.max(F.when(in_version, F.col(score))).alias(score)
                for score in score_cols
            ),
            F.min("captured_at").alias("valid_from"),
            F.min(F.when(~in_version, F.col("captured_at"))).alias("valid_to"),
            F.count_if(in_version).alias("readings"),
        )
    )


def find_best_match_changes(
    requests: DataFrame, candidates: DataFrame, profile: SearchProfile = CAPTURED_SITE
) -> DataFrame:
    """Return one row per name and capture where the URL of the name's best match changed."""
    captures = materialize(shortlists.from_all_captures(candidates, profile))
    changed_captures = (
        order_within_keys(captures, ["search_url"], CAPTURE_ORDER)
        .with_previous("previous", "shortlist")
        .rows.where(F.col("shortlist") != F.col("previous.shortlist"))
    )
    names = aggregate_by_name(requests, profile)
    changes_by_name = lookup_join(
        changed_captures,
        names,
        "search_url",
        "inner",
        spread_by="capture_id",
        sized_like=captures,
    )
    key = F.col("title_key")
    match_urls = F.struct(
        shortlists.best_match("previous.shortlist", key)["detail_url"].alias("old_url"),
        shortlists.best_match("shortlist", key)["detail_url"].alias("new_url"),
    )
    return (
        with_column_evaluated_once(changes_by_name, "links", match_urls)
        .select("movie_name", *CAPTURE_ORDER, "links.*")
        .where(~F.col("old_url").eqNullSafe(F.col("new_url")))
    )


def match_as_of_request(
    requests: DataFrame,
    candidates: DataFrame,
    details: DataFrame,
    profile: SearchProfile = CAPTURED_SITE,
) -> DataFrame:
    """Return each request's capture, best match and film detail snapshot as of the request time."""
    request_order = (F.col("requested_at"), F.col("request_id"))
    searches = requests.select(
        "request_id",
        "requested_at",
        title_key("movie_name").alias("title_key"),
        search_url("movie_name", profile.search_prefix).alias("search_url"),
    )
    captures = materialize(shortlists.from_all_captures(candidates, profile))
    capture_order = (F.col("captured_at"), F.col("capture_id"))
    with_capture = as_of_join(
        searches, captures, "search_url", request_order, capture_order, name="capture"
    )

    best_match = shortlists.best_match("capture.shortlist", F.col("title_key"))
    best_matches = materialize(
        with_column_evaluated_once(with_capture, "winner", best_match).select(
            *request_order,
            "capture.capture_id",
            "winner.detail_url",
            "winner.release_year",
        )
    )

    snapshots = details.select("detail_url", *DETAIL_ORDER).distinct()
    snapshot_order = (F.col("captured_at"), F.col("detail_id"))
    return as_of_join(
        best_matches,
        snapshots,
        "detail_url",
        request_order,
        snapshot_order,
        name="reading",
    ).select(
        "request_id", "capture_id", "detail_url", "release_year", "reading.detail_id"
    )


def find_result_changes(results: DataFrame) -> DataFrame:
    """Return one row per film field that differs from the title's previous successful lookup."""
    fields = [
        F.struct(
            F.lit(field).alias("field_name"),
            F.col(f"previous.{field}").alias("old_value"),
            F.col(field).alias("new_value"),
        )
        for field in FILM_FIELDS
    ]
    return (
        order_within_keys(filter_successful_lookups(results), ["title_key"], ["id"])
        .with_previous("previous", "id", *FILM_FIELDS)
        .rows.where(F.col("previous").isNotNull())
        .select(
            "id",
            "title_key",
            F.col("previous.id").alias("previous_id"),
            F.inline(F.array(*fields)),
        )
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            "id", "field_name", "title_key", "previous_id", "old_value", "new_value"
        )
    )
