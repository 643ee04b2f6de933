"""End-to-end lookup jobs that turn requested titles into enriched result rows."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch import scratch
from reelmatch.functions.times import utc_time
from reelmatch.operators import enrichment, replay
from reelmatch.operators.sites import CapturedSite, RedirectedSite, StoredSite
from reelmatch.profiles import CAPTURED_SITE, STORED_SITE, SearchProfile, SiteProfile
from reelmatch.schemas import RESULT_FIELDS
from reelmatch.sinks.extracts import ExtractedSite
from reelmatch.sinks.stores import ResultTable
from reelmatch.sources.tables import read_table
from reelmatch.validation import require_rows
from reelmatch.workflows import recovery


def _load_captured_site(
    spark: SparkSession, data_dir: str, profile: SearchProfile = CAPTURED_SITE
) -> CapturedSite:
    candidates = read_table(spark, data_dir, "search_candidates")
    return CapturedSite(
        candidates, read_table(spark, data_dir, "film_details"), profile
    )


def _read_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "movie_requests").select(
        "request_id", "movie_name"
    )
    require_rows(requests, "requests")
    return requests


def enrich_requests(
    spark: SparkSession, data_dir: str, profile: SiteProfile = STORED_SITE
) -> DataFrame:
    """Enrich each request with the fields of its newest exact match in the stored pages."""
    site = StoredSite(read_table(spark, data_dir, "site_pages"), profile)
    return enrichment.enrich(_read_lookup_requests(spark, data_dir), site)


def enrich_requests_following_redirects(
    spark: SparkSession, data_dir: str, profile: SiteProfile = STORED_SITE
) -> DataFrame:
    """Enrich requests from the stored pages, following redirects as a browser would."""
    site = StoredSite(read_table(spark, data_dir, "site_pages"), profile)
    return enrichment.enrich(
        _read_lookup_requests(spark, data_dir), RedirectedSite(site)
    )


def replay_requests(
    spark: SparkSession, data_dir: str, profile: SiteProfile = STORED_SITE
) -> DataFrame:
    """Enrich each request from the stored pages as of its request time, to backfill or audit live lookups."""
    requests, fetches = (
        read_table(spark, data_dir, name) for name in ("movie_requests", "site_pages")
    )
    return replay.replay(requests, fetches, profile)


def refresh_extracts_and_enrich(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2026, 3, 1),
    period: timedelta = timedelta(days=14),
) -> DataFrame:
    """Incrementally refresh the stored `extracts` and report how fetches since `cutoff` change the results.

    Fetches are loaded in three batches: before the cutoff, within `period` after it, and the rest.
    Requests are enriched after the first and last batches, both times without reading any HTML.
    """
    site = ExtractedSite(
        spark, f"{scratch.resolve_output_folder(spark, output_dir)}/extracts"
    )
    requests = _read_lookup_requests(spark, data_dir)
    fetches = read_table(spark, data_dir, "site_pages")
    is_after_cutoff, is_after_period = (
        F.col("fetched_at") >= utc_time(start) for start in (cutoff, cutoff + period)
    )

    def load_remaining_batches() -> None:
        site.refresh(fetches.where(is_after_cutoff & ~is_after_period))
        site.refresh(fetches.where(is_after_period))

    site.refresh(fetches.where(~is_after_cutoff))
    return enrichment.enrich_with_changes(requests, site, load_remaining_batches)


def enrich_captured_requests(
    spark: SparkSession, data_dir: str, profile: SearchProfile = CAPTURED_SITE
) -> DataFrame:
    """Enrich each request with the fields of its newest exact match in the browser captures."""
    site = _load_captured_site(spark, data_dir, profile)
    return enrichment.enrich(_read_lookup_requests(spark, data_dir), site)


def total_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lookup outcomes for the captured site, per run and in total."""
    requests = read_table(spark, data_dir, "movie_requests")
    return enrichment.summarize_run_outcomes(
        requests, _load_captured_site(spark, data_dir)
    )


def list_fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages to fetch or refetch, with the requests blocked by each."""
    site = StoredSite(read_table(spark, data_dir, "site_pages"))
    return enrichment.build_fetch_backlog(
        read_table(spark, data_dir, "movie_requests"), site
    )


def list_stale_films(
    spark: SparkSession, data_dir: str, max_age: timedelta = timedelta(days=14)
) -> DataFrame:
    """List the film pages that need a refresh because they are stale relative to the requests they serve."""
    site = StoredSite(read_table(spark, data_dir, "site_pages"))
    return enrichment.find_stale_films(
        read_table(spark, data_dir, "movie_requests"), site, max_age
    )


def resume_stopped_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the requests that stopped runs left unprocessed and store the results."""
    return recovery.resume_runs(
        read_table(spark, data_dir, "lookup_runs"),
        read_table(spark, data_dir, "movie_requests"),
        _load_captured_site(spark, data_dir),
        scratch.resolve_output_folder(spark, output_dir),
    )


def retry_failed_lookups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the stored results to `movies`, retry failed lookups and update those that now succeed."""
    table = ResultTable(
        spark, f"{scratch.resolve_output_folder(spark, output_dir)}/movies"
    )
    table.create(read_table(spark, data_dir, "stored_movies"))
    recovery.retry_failures(table, _load_captured_site(spark, data_dir))
    repaired = F.coalesce("repaired", F.lit(False)).alias("repaired")
    return table.read().select("id", *RESULT_FIELDS, repaired)
