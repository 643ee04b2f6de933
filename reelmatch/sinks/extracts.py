"""Persisted page extracts for a site, so each page only has to be parsed once."""

import hashlib
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.files import HadoopPath
from reelmatch.operators.clustered import build_pushdown_filter
from reelmatch.operators.extraction import get_latest_pages
from reelmatch.operators.extracts import FILM_TYPE, SHORTLIST_TYPE, build_page_extracts
from reelmatch.operators.keyed import newest
from reelmatch.operators.sites import among
from reelmatch.profiles import STORED_SITE, SiteProfile
from reelmatch.schemas import FETCH_ORDER
from reelmatch.sinks.catalog import BucketedTable, CatalogView
from reelmatch.validation import InputError, require_columns

_SCHEMA = (
    "url string, fetched_at timestamp_ntz, page_id bigint, http_status int, redirect_url string,"
    f" shortlist {SHORTLIST_TYPE}, film {FILM_TYPE}"
)


class ExtractedSite:
    """A `FetchedSite` backed by the extracts at `path`, equivalent to a `StoredSite` over all ingested fetches.

    Searches and films share one table, bucketed by URL. A refresh therefore updates both atomically,
    and lookups neither read HTML nor shuffle the stored data. If `name` is set, the extracts are also
    exposed as the catalog views `<name>_searches` and `<name>_films`. Extracts are tied to the `profile`
    that built them and any other is rejected; after changing selectors, rebuild them at a new path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        profile: SiteProfile = STORED_SITE,
        buckets: int | None = None,
        name: str | None = None,
    ):
        self.profile = profile
        profile_hash = hashlib.sha256(repr(astuple(profile)).encode()).hexdigest()
        if set(HadoopPath(spark, f"{path}/_profile").names()) - {profile_hash}:
            raise InputError(f"The extracts at {path} were made with another profile")
        self._profile_marker = HadoopPath(spark, f"{path}/_profile/{profile_hash}")
        self._table = BucketedTable(spark, path, _SCHEMA, "url", FETCH_ORDER, buckets)
        self._views = [
            CatalogView(spark, f"{name}_{kind}", path)
            for kind in ("searches", "films")
            if name
        ]

    @property
    def fetches(self) -> DataFrame:
        """All stored rows, which may include superseded versions."""
        return self._table.versions()

    def exists(self) -> bool:
        """Return whether the site has been refreshed at least once."""
        return self._table.exists()

    def refresh(self, fetches: DataFrame, label: str = "") -> None:
        """Upsert a batch of fetches, parsing only the latest per URL and without reading stored data.

        A newer error, redirect or unusable page supersedes a valid one, and an older fetch never
        supersedes a newer one. Batches can therefore arrive out of order or be replayed.
        """
        require_columns(fetches, ["url", *FETCH_ORDER, "html"], "the pages")
        if not self._profile_marker.exists():
            self._profile_marker.touch()
        self._table.merge(
            build_page_extracts(get_latest_pages(fetches), self.profile), label
        )
        for view, extract_col, columns in zip(
            self._views, ("shortlist", "film"), ("page.shortlist", "page.film.*")
        ):
            latest_page = f"max_by(struct(fetched_at, page_id, {extract_col}), struct(fetched_at, page_id)) AS page"
            view.define(
                f"SELECT url, page.fetched_at, page.page_id, {columns}"
                f" FROM (SELECT url, {latest_page} FROM ({self._table.versions_query()}) GROUP BY url)"
                f" WHERE page.{extract_col} IS NOT NULL"
            )

    def read(self) -> DataFrame:
        """Return the latest fetch per URL. `shortlist` and `film` are null where they could not be extracted."""
        return self._table.read()

    def searches(self, urls: DataFrame | None = None) -> DataFrame:
        versions = self.fetches.where(
            F.col("url").startswith(self.profile.search_prefix)
        )
        return _filter_usable_extracts(versions, "shortlist", urls).select(
            F.col("url").alias("search_url"), "shortlist"
        )

    def films(self, urls: DataFrame | None = None) -> DataFrame:
        return _filter_usable_extracts(self.fetches, "film", urls).select(
            F.col("url").alias("detail_url"), "film.*"
        )


def _filter_usable_extracts(
    versions: DataFrame, extract_col: str, urls: DataFrame | None
) -> DataFrame:
    """Return the latest version of each URL, dropping those where `extract_col` is null.

    A small set of `urls` is pushed down to the scan, which then reads only the matching buckets and pages.
    """
    if (
        urls is not None
        and (url_filter := build_pushdown_filter(versions, "url", urls)) is not None
    ):
        versions, urls = versions.where(url_filter), None
    latest = among(versions, "url", urls, lambda df: newest(df, ["url"], FETCH_ORDER))
    return latest.where(F.col(extract_col).isNotNull())
