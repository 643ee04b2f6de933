"""Tests for the lookup rules, using handwritten pages and captures."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from reelmatch.operators import extraction, history, matching, shortlists
from reelmatch.operators.enrichment import enrich, summarize_run_outcomes
from reelmatch.profiles import CAPTURED_SITE
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import (
    make_capture_rows,
    make_fetch_row,
    make_film_page_html,
    make_film_detail_row,
    make_request_row,
    make_search_result_html,
    make_search_page_html,
    table,
)
from tests.support.slow_lookup import STORED_SEARCH_PREFIX

MISSING_FIELDS = ("N/A",) * 10

SALT_SEARCH_HTML = (
    make_search_page_html(("Salt Road", 1984, "/m/salt_1984"))
    + make_search_result_html(
        '<a data-qa="info-name" href="/m/salt"> SALT ROAD </a>',
        'releaseyear="" startyear=2021',
    )
    + make_search_result_html(
        '<a slot="title" href="/m/salt_2">Salt Road II</a>', 'releaseyear="2024"'
    )
)
SALT_FILM_HTML = make_film_page_html(
    " 83% ",
    """<score-board audiencescore="90"></score-board>
    <rt-text slot="content">Two   riders &amp;amp; a map.</rt-text>
    <rt-text slot="metadataProp">PG-13,</rt-text>
    <rt-link data-qa="item-value" href="/browse/genres:drama">Drama / Adventure</rt-link>
    <rt-link data-qa="item-value" href="/person/1">Not a genre</rt-link>
    <media-review-card-critic><rt-text data-qa="review-text">Taut.</rt-text></media-review-card-critic>
    <blockquote>Taut.</blockquote><blockquote>Too long.</blockquote>""",
)
SALT_FIELDS = (
    "83%",
    "90",
    "Two riders & a map.",
    "PG-13",
    "Drama, Adventure",
    "Taut.",
    "Too long.",
)


def make_requests_df(spark, *names):
    return table(
        spark,
        "movie_requests",
        [make_request_row(request_id, name) for request_id, name in enumerate(names)],
    )


def test_falls_back_to_next_selector_only_when_no_element_matches(spark):
    pages = {
        "absent": '<p class="synopsis">Plot</p><b class="rating">R,</b>',
        "empty": '<rt-text slot="content"> </rt-text><p class="synopsis">Plot</p>',
        "boards": '<score-board tomatometerscore=""></score-board><score-board audiencescore="9">',
    }
    fetches = table(
        spark,
        "site_pages",
        [make_fetch_row(1, url, html) for url, html in pages.items()],
    )
    fields = extraction.raw_film_fields(fetches).where(F.col("selector_no").isNotNull())
    assert_same_rows(
        fields.select("url", "field_name", "selector_no", "raw_value"),
        [
            ("absent", "storyline", 3, "Plot"),
            ("absent", "rating", 3, "R,"),
            ("empty", "storyline", 1, ""),
            ("boards", "tomatometer_score", 3, ""),
        ],
    )


def test_title_link_and_year_selectors_are_scoped_to_each_result(spark):
    html = (
        '<span data-qa="info-year">1999</span>'
        + make_search_result_html(
            '<a data-qa="info-name" href="/b">B</a><a slot="title">A</a>'
        )
        + make_search_result_html(
            '<span data-qa="info-year">TBA</span><span>(2001)</span>'
        )
        + make_search_result_html(
            '<a slot="title" href="//other.example/c"></a><span class="a-year">1895</span>'
        )
    )
    pages = extraction.parse_search_pages(
        table(spark, "site_pages", [make_fetch_row(1, STORED_SEARCH_PREFIX, html)])
    )
    expected = [
        (1, "A", None, 0),
        (2, None, None, 0),
        (3, "", "https://other.example/c", 1895),
    ]
    assert collect_rows(pages.select(F.inline("results"))) == expected


def test_invalid_utf8_bytes_are_replaced_without_affecting_other_text(spark):
    # Synthetic page containing an invalid UTF-8 byte.
    html = F.lit(make_film_page_html("8#0").encode().replace(b"#", b"\xff")).cast(
        "string"
    )
    films = extraction.film_records(spark.range(1).withColumn("html", html))
    assert collect_rows(films.select("tomatometer_score")) == [("8�0",)]


UNRELATED_RESULTS = [(f"Other {number}", 2000) for number in range(10)]


def test_best_match_selection_and_unmatched_reasons(spark):
    cases = {
        " tide ": ([("Tide", 1999), ("TIDE", 2010), ("Tides", 2020)], 2, None),
        "Tie": ([("Tie", 2010), ("Tie", 2010)], 1, None),
        "Undated": ([("Undated", 0)], 1, None),
        "Shown": ([("Shown", 2020, "s", "tv")] * 10 + [("Shown", 2001)], 11, None),
        " ": ([(None, 2020), ("", 2001)], 2, None),
        "Late": ([*UNRELATED_RESULTS, ("Late", 2001)], None, ("beyond_limit", 11)),
        "Crowded": (
            [(None, 0), *UNRELATED_RESULTS[1:], ("Crowded", 2001)],
            None,
            ("beyond_limit", 11),
        ),
        "Soap": (
            [("x", 0), ("Soap", 0, "s", None), ("Soap", 0, "s", "Movie")],
            None,
            ("other_media", 2),
        ),
        "Low  Tide": ([("Low Tide", 2001)], None, ("not_listed", None)),
        "Maree": ([("Marée", 2001)], None, ("not_listed", None)),
        "Dropped": ([("Person", 0, "p", "person")], None, ("not_listed", None)),
        "Unseen": ([], None, ("no_search", None)),
    }
    rows = make_capture_rows(
        "Dropped", ("x", 0), ("Dropped", 2001), capture_id=99, hour=-1
    )
    for capture_id, (name, (results, _, _)) in enumerate(cases.items()):
        rows += 2 * make_capture_rows(name, *results, capture_id=capture_id)
    requests = make_requests_df(spark, *cases, None)
    candidates = table(spark, "search_candidates", rows)

    best_matches = matching.find_best_matches(requests, candidates).select(
        "movie_name", "result_rank"
    )
    assert_same_rows(
        best_matches, [(None, None), *((name, case[1]) for name, case in cases.items())]
    )
    unmatched = matching.find_unmatched_requests(requests, candidates).drop(
        "request_id"
    )
    expected_reasons = [(name, *case[2]) for name, case in cases.items() if case[2]]
    assert_same_rows(unmatched, [(None, "null_name", None), *expected_reasons])


def test_unmatched_reasons_handle_edge_case_names_and_use_only_the_latest_capture(
    spark,
):
    rows = [
        *make_capture_rows(
            "A B",
            *UNRELATED_RESULTS,
            ("a%20b", 0),
            ("A B\xa0", 0, "show", "tv"),
            capture_id=1,
        ),
        *make_capture_rows("ΟΔΟΣ 9", *UNRELATED_RESULTS, ("οδος 9", 0), capture_id=2),
        *make_capture_rows("", (None, 0), (" ", 0, None, None), capture_id=3),
        *make_capture_rows("Gone", *UNRELATED_RESULTS, ("Gone", 0), capture_id=4),
        *make_capture_rows("Gone", (None, 0), capture_id=5),
        *make_capture_rows("Moved", ("Moved", 0), capture_id=7, hour=-1),
        *make_capture_rows(
            "Moved", ("Gone", 0), ("Moved", 0, "show", "tv"), capture_id=6
        ),
    ]
    expected = [
        (1, "A B", "other_media", 12),
        (2, "A%20B", "beyond_limit", 11),
        (3, "ΟΔΟΣ 9", "beyond_limit", 11),
        (4, "ΟΔΟΣ%209", "not_listed", None),
        (5, "", "other_media", 2),
        (6, "Gone", "not_listed", None),
        (7, "Moved", "other_media", 2),
        (8, " Moved", "no_search", None),
        (9, None, "null_name", None),
    ]
    requests = table(
        spark, "movie_requests", 2 * [make_request_row(*row[:2]) for row in expected]
    )
    assert_same_rows(
        matching.find_unmatched_requests(
            requests, table(spark, "search_candidates", 2 * rows)
        ),
        2 * expected,
    )
    unmatched_without_captures = matching.find_unmatched_requests(
        requests, table(spark, "search_candidates", [])
    )
    assert_same_rows(
        unmatched_without_captures.groupBy("reason").count(),
        [("no_search", 16), ("null_name", 2)],
    )


def test_as_of_match_uses_only_data_available_at_request_time(spark):
    candidates = (
        make_capture_rows("Tide", ("Tide", 1999, "old", "movie"), capture_id=1, hour=1)
        + make_capture_rows(
            "Tide", ("Tide", 2026, "new", "movie"), capture_id=2, hour=5
        )
        + make_capture_rows("Tide", ("Tide", 0, "show", "tv"), capture_id=3, hour=9)
    )
    details = [
        make_film_detail_row(1, "old", 2),
        make_film_detail_row(2, "old", 2, gate_ok=False),
        make_film_detail_row(3, "new", 6),
    ]
    actual = history.match_as_of_request(
        table(
            spark,
            "movie_requests",
            [make_request_row(hour, "Tide", hour) for hour in (0, 1, 2, 5, 9)],
        ),
        table(spark, "search_candidates", candidates),
        table(spark, "film_details", details),
    )
    expected = [
        (0, None, None, None, None),
        (1, 1, "old", 1999, None),
        (2, 1, "old", 1999, 2),
        (5, 2, "new", 2026, None),
        (9, 3, None, None, None),
    ]
    assert_same_rows(actual, expected)


def test_names_sharing_a_search_url_are_tracked_separately(spark):
    results = [
        ("ΟΔΟΣ 9", 2000, "spaced", "movie"),
        ("οδος%209", 2000, "escaped", "movie"),
    ]
    rows = make_capture_rows(" ΟΔΟΣ 9", ("Other", 0)) + make_capture_rows(
        " ΟΔΟΣ 9", *results, capture_id=2
    )
    changes = history.find_best_match_changes(
        make_requests_df(spark, " ΟΔΟΣ 9", " ΟΔΟΣ%209", "%20ΟΔΟΣ 9"),
        table(spark, "search_candidates", rows),
    )
    expected = [(" ΟΔΟΣ 9", 2, None, "spaced"), (" ΟΔΟΣ%209", 2, None, "escaped")]
    assert_same_rows(changes.drop("captured_at"), expected)


def test_filtered_shortlists_preserve_all_matches_for_edge_case_names(spark):
    titles_by_name = {
        "A B": ["a%20b", "A B "],
        "ΟΔΟΣ ": ["οδος"],
        "İz": ["İZ"],
        " ": ["", "%20"],
        "x": ["y", None],
    }
    rows = [
        row
        for capture_id, (name, titles) in enumerate(titles_by_name.items())
        for row in make_capture_rows(
            name, *((title, 2001) for title in titles), capture_id=capture_id
        )
    ]
    candidates = table(spark, "search_candidates", rows)
    expected_ranks = {
        "A%20B": 1,
        "A B": 2,
        "ΟΔΟΣ ": 1,
        "İz": 1,
        " ": 1,
        "%20": 2,
        "x": None,
    }
    requests = table(
        spark,
        "movie_requests",
        [make_request_row(*id_and_name) for id_and_name in enumerate(expected_ranks)],
    )
    unfiltered = shortlists.from_latest_captures(candidates)
    filtered = [
        shortlists.filter_possible_matches(unfiltered, CAPTURED_SITE),
        shortlists.from_all_captures(candidates),
    ]
    for searches in (unfiltered, *filtered):
        names = matching.with_matches(
            matching.aggregate_by_name(requests, CAPTURED_SITE), searches
        )
        assert_same_rows(
            names.select("movie_name", F.get("matches.result_rank", 0)),
            expected_ranks.items(),
        )
