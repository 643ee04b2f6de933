"""Tests for lookups against stored extracts: results, query plans and interrupted refreshes."""

import re
from dataclasses import replace
from datetime import datetime

import pytest

from reelmatch.operators import clustered, keyed
from reelmatch.operators.enrichment import enrich, build_fetch_backlog
from reelmatch.plans import lookups
from reelmatch.profiles import STORED_SITE
from reelmatch.sinks import tables
from reelmatch.sinks.extracts import ExtractedSite
from reelmatch.sources.tables import read_table
from reelmatch.streaming.lookups import RequestEnrichment
from reelmatch.validation import InputError
from tests.support import slow_lookup
from tests.support.compare import assert_same_rows, load
from tests.support.rows import (
    TIDE_PAGES,
    make_fetch_row,
    make_film_page_html,
    make_request_row,
    make_search_page_html,
    table,
)
from tests.support.slow_lookup import STORED_FILM_PREFIX, STORED_SEARCH_PREFIX
from tests.support.stops import Stopped, stop_before_write
from tests.support.streams import FileStreamSource


def enrich_movie_names(spark, site, *names):
    requests = table(
        spark,
        "movie_requests",
        [make_request_row(n, name) for n, name in enumerate(names)],
    )
    return enrich(requests, site).select("movie_name", "outcome", "tomatometer_score")


def test_uses_latest_fetch_after_out_of_order_batches_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "WRITES_BETWEEN_SIZE_CHECKS", 3)
    fog_fetch = make_fetch_row(
        3,
        STORED_SEARCH_PREFIX + "Fog",
        make_search_page_html(("Fog", 1980, "/elsewhere")),
        hour=5,
    )
    newer_batch = [
        fog_fetch,
        fog_fetch,
        make_fetch_row(
            4, "https://films.example.org/elsewhere", make_film_page_html("7%")
        ),
    ]
    newer_batch += [
        make_fetch_row(0, STORED_FILM_PREFIX + "tide", hour=1, status=503),
        make_fetch_row(6, STORED_SEARCH_PREFIX + "Rain", "busy", hour=1),
    ]
    older_batch = [
        *TIDE_PAGES,
        make_fetch_row(9, STORED_SEARCH_PREFIX + "Fog"),
        make_fetch_row(
            5, STORED_SEARCH_PREFIX + "Rain", make_search_page_html(), hour=1
        ),
    ]
    path = f"{tmp_path}/desk's extracts"
    assert_same_rows(
        enrich_movie_names(spark, ExtractedSite(spark, path), "Tide"),
        [("Tide", "search_failed", "N/A")],
    )
    for num_buckets, batch in enumerate([[], newer_batch, older_batch, older_batch], 2):
        ExtractedSite(spark, path, buckets=num_buckets, name="site").refresh(
            table(spark, "site_pages", batch)
        )

    expected = [
        ("Tide", "detail_failed", "N/A"),
        ("Fog", "success", "7%"),
        ("Rain", "search_failed", "N/A"),
    ]
    assert_same_rows(
        enrich_movie_names(spark, ExtractedSite(spark, path), "Tide", "Fog", "Rain"),
        expected,
    )
    assert_same_rows(
        spark.sql("SELECT page_id, shortlist.title FROM site_searches"),
        [(1, ["Tide"]), (3, ["Fog"])],
    )
    assert_same_rows(
        spark.sql("SELECT page_id, tomatometer_score FROM site_films"), [(4, "7%")]
    )
    assert len(list(tmp_path.glob("*/2_buckets/write=*-replace-*"))) == 1


def test_interrupted_refresh_has_no_effect_and_dropped_table_is_reregistered(
    spark, tmp_path
):
    site = ExtractedSite(spark, str(tmp_path), buckets=2)
    existing_tables = {entry.name for entry in spark.catalog.listTables()}
    site.refresh(table(spark, "site_pages", TIDE_PAGES))
    with pytest.raises(Stopped), stop_before_write("2_buckets"):
        site.refresh(
            table(
                spark,
                "site_pages",
                [make_fetch_row(7, STORED_FILM_PREFIX + "tide", hour=1)],
            )
        )
    assert site.read().count() == 2
    [registered_table] = {
        entry.name for entry in spark.catalog.listTables()
    } - existing_tables
    spark.sql(f"DROP TABLE {registered_table}")
    assert_same_rows(
        enrich_movie_names(spark, ExtractedSite(spark, str(tmp_path)), "Tide"),
        [("Tide", "success", "91%")],
    )


@pytest.mark.parametrize("sieved_keys", [keyed.MAX_BROADCAST_KEYS, 0])
def test_lookup_does_not_read_html_or_shuffle_extracts(
    spark, tmp_path, configure, monkeypatch, sieved_keys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", sieved_keys)
    site = ExtractedSite(spark, str(tmp_path))
    for page in TIDE_PAGES:
        site.refresh(table(spark, "site_pages", [page]))
    search_urls = table(spark, "search_url string", [(STORED_SEARCH_PREFIX,)])
    for df in (
        search_urls.join(site.searches(search_urls), "search_url", "left"),
        enrich_movie_names(spark, site, "Tide"),
    ):
        plan_lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
        [scan_index] = [
            index
            for index, line in enumerate(plan_lines)
            if "SelectedBucketsCount" in line
        ]
        ancestors, depth = [], len(plan_lines[scan_index])
        for line in plan_lines[scan_index::-1]:
            if (indent := re.search(r"\w", line).start()) < depth:
                ancestors = [*ancestors, line[indent:]]
                depth = indent
        scan_to_join = "\n".join(ancestors).partition("LeftOuter")[0]
        assert "SortMergeJoin" in scan_to_join and "Exchange" not in scan_to_join
        assert not re.search("html[#:]|Python", "".join(plan_lines))


def test_rejects_extracts_from_a_different_profile(spark, tmp_path):
    ExtractedSite(spark, str(tmp_path)).refresh(table(spark, "site_pages", TIDE_PAGES))
    assert ExtractedSite(spark, str(tmp_path), replace(STORED_SITE)).exists()
    with pytest.raises(InputError, match="another profile"):
        ExtractedSite(
            spark, str(tmp_path), replace(STORED_SITE, storyline=("p.about",))
        )


def test_lookup_with_few_keys_prunes_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(clustered, "MIN_BYTES_TO_SEEK", 0)
    monkeypatch.setattr(clustered, "MAX_SOUGHT_KEYS", 2)
    site = ExtractedSite(spark, str(tmp_path), buckets=8)
    extra_pages = [
        make_fetch_row(10 + n, f"{STORED_FILM_PREFIX}{n}", make_film_page_html())
        for n in range(50)
    ]
    site.refresh(table(spark, "site_pages", TIDE_PAGES + extra_pages))
    for key_count, bucket_count_pattern in [(1, "1"), (2, "[12]"), (3, "8")]:
        urls = [(f"{STORED_FILM_PREFIX}{n}",) for n in range(key_count)]
        films = site.films(table(spark, "url string", [*urls, *urls, (None,)]))
        plan = films._jdf.queryExecution().executedPlan().toString()
        assert re.search(f"SelectedBucketsCount: {bucket_count_pattern} out of 8", plan)
        assert_same_rows(films.select("detail_url"), urls)
    assert_same_rows(
        enrich_movie_names(spark, site, "Tide"), [("Tide", "success", "91%")]
    )
    assert_same_rows(
        enrich_movie_names(spark, site, None), [(None, "invalid_request", "N/A")]
    )


def test_refresh_is_visible_to_later_micro_batches(spark, tmp_path):
    requests = FileStreamSource(spark, tmp_path, "movie_requests")
    path = f"{tmp_path}/extracts"
    ExtractedSite(spark, path).refresh(table(spark, "site_pages", TIDE_PAGES))
    job = RequestEnrichment(
        requests.stream, ExtractedSite(spark, path), f"{tmp_path}/out"
    )
    requests.send(make_request_row(1, "Tide"))
    job.run()
    ExtractedSite(spark, path).refresh(
        table(
            spark,
            "site_pages",
            [
                make_fetch_row(
                    3, STORED_FILM_PREFIX + "tide", make_film_page_html("5%"), 1
                )
            ],
        )
    )
    requests.send(make_request_row(2, "Tide"))
    assert_same_rows(
        job.run().select("request_id", "tomatometer_score"), [(1, "91%"), (2, "5%")]
    )


def test_job_matches_reference_lookup_before_and_after_refresh(spark, any_data_dir):
    fetches = slow_lookup.parsed_fetches(any_data_dir)
    previous_site = slow_lookup.build_reference_site(
        [page for page in fetches if page["fetched_at"] < datetime(2026, 3, 1)]
    )
    expected = []
    for row in load(any_data_dir, "movie_requests"):
        old, new = (
            site.look_up(row["movie_name"])
            for site in (previous_site, slow_lookup.stored_site(any_data_dir))
        )
        changed = old.columns[:-1] != new.columns[:-1]
        expected.append(
            (row["request_id"], row["movie_name"], *new.columns, old.outcome, changed)
        )
    assert_same_rows(lookups.refresh_extracts_and_enrich(spark, any_data_dir), expected)
