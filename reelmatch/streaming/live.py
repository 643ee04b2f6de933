"""Point-in-time enrichment of a request stream against a stream of page fetches."""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelmatch.operators import replay, shortlists
from reelmatch.operators.extraction import with_film
from reelmatch.operators.extracts import SHORTLIST_TYPE
from reelmatch.operators.tallies import KeyTally, materialize_counted
from reelmatch.profiles import STORED_SITE, SiteProfile
from reelmatch.scratch import materialize
from reelmatch.sinks.logs import KeyedLog
from reelmatch.sinks.tables import Table
from reelmatch.streaming.job import StreamJob
from reelmatch.streaming.page_state import (
    QUERY_KIND,
    MIN_TIMESTAMP,
    EVENT_SCHEMA,
    with_versions_from_state,
)

_REQUEST_KIND = "request"


class LiveEnrichment(StreamJob):
    """Enriches each request from the latest pages as of its request time and appends it to `results`.

    The output matches `replay.enrich_as_of` over the fetches received so far, however late the
    request arrives. Requests never wait for a page, and results are never updated.

    Each page is parsed once, and Spark's keyed state holds the latest shortlist or film per URL. A
    batch queries the state for its searches and then for the films they list, so it scans no table
    and reads only the state that its URLs hash to. Every version is also appended to the `history`
    log, which is queried only for URLs that were refetched before a request arrived.
    A new job starts with empty state unless it is seeded with `known`, the output of `ExtractedSite.read`.
    """

    def __init__(
        self,
        requests: DataFrame,
        fetches: DataFrame,
        output_dir: str,
        profile: SiteProfile = STORED_SITE,
        known: DataFrame | None = None,
    ):
        request = _build_event(
            _REQUEST_KIND, *map(F.col, ("url", "time", "request_id", "movie_name"))
        )
        request_events = replay.to_timed_requests(requests, profile).select(
            F.inline(F.array(request))
        )
        state_queries = request_events.where(F.col("url").isNotNull()).select(
            F.inline(F.array(_state_query_event(F.col("url"))))
        )

        is_search = F.col("url").startswith(profile.search_prefix)
        parsed_searches = shortlists.with_shortlist(fetches.where(is_search), profile)
        searches = _to_version_events(
            replay.to_search_versions(parsed_searches, profile)
        )
        films = _to_version_events(replay.to_film_versions(with_film(fetches, profile)))
        initial_searches = initial_films = self._first_versions = None
        if known is not None:
            initial_searches = _to_version_events(
                replay.to_search_versions(known.where(is_search), profile)
            )
            initial_films = _to_version_events(replay.to_film_versions(known))
            self._first_versions = initial_searches.union(initial_films)

        searches = with_versions_from_state(
            state_queries.union(searches), replay.SEARCH, initial_searches
        )
        pages = with_versions_from_state(
            _with_film_queries(searches).union(films), replay.FILM, initial_films
        )
        super().__init__(pages.union(request_events), output_dir)
        self.results = Table(
            self.spark, f"{output_dir}/results", replay.LOOKUP_RESULT_SCHEMA
        )
        self.history = KeyedLog(
            self.spark, f"{output_dir}/history", replay.VERSION_SCHEMA, "url"
        )

    def commit(self, batch: DataFrame, batch_id: int, label: str) -> None:
        is_request = F.col("kind") == _REQUEST_KIND
        new_versions = batch.where(~is_request & ~F.col("recalled"))
        if batch_id == 0 and self._first_versions is not None:
            new_versions = new_versions.union(self._first_versions)
        self.history.append(new_versions, label)

        requests = batch.where(is_request).selectExpr(
            "id AS request_id", "content AS movie_name", "time", "url"
        )
        # Late requests load versions from the history log that the batch's key statistics do not cover.
        fetch_stats = (
            self._traffic.fetched if self._traffic.late_before is None else None
        )
        enriched = replay.enrich_as_of(
            requests, partial(self._versions, batch), self._traffic.asked, fetch_stats
        )
        self.results.append(enriched, label)

    def result(self) -> DataFrame:
        return self.results.read()

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        self._traffic = _BatchObserver(batch)
        super()._commit(self._traffic.rows, batch_id)

    def _versions(self, batch: DataFrame, kind: str, requests: DataFrame) -> DataFrame:
        """Return the page versions of type `kind` needed to enrich `requests`.

        The batch holds each URL's version from state and all later ones. Earlier ones come from the history log.
        """
        matches_kind = F.col("kind") == kind
        state_versions = batch.where(matches_kind & F.col("recalled")).selectExpr(
            "url AS recalled_url", "time"
        )
        late_requests = requests.where(self._traffic.may_be_late())
        required_urls = (
            late_requests.where(F.col("url").isNotNull())
            .groupBy("url")
            .agg(F.min("time").alias("since"))
        )
        is_covered = (F.col("url") == F.col("recalled_url")) & (
            F.col("time") <= F.col("since")
        )
        state_misses, count = materialize_counted(
            required_urls.join(state_versions, is_covered, "left_anti")
        )

        versions = batch.where(matches_kind & (F.col("time") > MIN_TIMESTAMP)).drop(
            "recalled"
        )
        return (
            versions.union(
                materialize(self.history.of_keys(state_misses).where(matches_kind))
            )
            if count
            else versions
        )


class _BatchObserver:
    """Collects batch statistics while `rows` is written, so join planning needs no extra pass."""

    def __init__(self, batch: DataFrame):
        is_request = F.col("kind") == _REQUEST_KIND
        url = F.col("url")
        time = F.col("time")
        self.asked = KeyTally(batch, F.when(is_request, url))
        self.fetched = KeyTally(self.asked.rows, F.when(~is_request, url))
        min_request_time = F.min(F.when(is_request, time))
        max_state_time = F.max(F.when(F.col("recalled"), time))
        late_before = F.when(min_request_time < max_state_time, max_state_time)
        self._times = Observation()
        self.rows = self.fetched.rows.observe(
            self._times, late_before.alias("late_before")
        )

    @property
    def late_before(self) -> int | None:
        """The timestamp of the latest version read from state, or None if no request predates it."""
        return self._times.get["late_before"]

    def may_be_late(self) -> Column:
        """Return a filter for requests that predate a version read from state. Only these can need the history."""
        return (
            F.lit(False)
            if self.late_before is None
            else F.col("time") < self.late_before
        )


def _build_event(
    kind: str, url: Column, time: Column, event_id: Column, content: Column
) -> Column:
    return F.struct(F.lit(kind), url, time, event_id, content, F.lit(False)).cast(
        f"struct<{EVENT_SCHEMA}>"
    )


def _to_version_events(versions: DataFrame) -> DataFrame:
    return versions.withColumn("recalled", F.lit(False))


def _state_query_event(url: Column) -> Column:
    return _build_event(QUERY_KIND, url, F.lit(0), F.lit(0), F.lit(None))


def _with_film_queries(searches: DataFrame) -> DataFrame:
    """Add a state query for each film listed in `searches`. A union would run the stateful operator twice."""
    detail_urls = F.coalesce(
        F.array_compact(F.from_json("content", SHORTLIST_TYPE)["detail_url"]), F.array()
    )
    return searches.select(
        F.inline(
            F.array_prepend(F.transform(detail_urls, _state_query_event), F.struct("*"))
        )
    )
