"""Test jobs on small synthetic inputs with hand-computed expected results."""

import json

import pyarrow.parquet as pq
import pytest

from reelmatch.plans import demand, films, matching, results
from reelmatch.sinks.tables import Table
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    make_arrow_table,
    at,
    make_capture_rows,
    make_film_detail_row,
    make_request_row,
)
from tests.support.slow_lookup import STORED_SEARCH_PREFIX


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *job_args, **tables):
        for name, rows in tables.items():
            pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
        return job(spark, str(tmp_path), *job_args)

    return run_job


def requests(*names):
    return [
        make_request_row(i, name, run_id=i % 2) for i, name in enumerate(names, start=1)
    ]


def make_stored_records(*rows):
    return [
        {"id": i, "status": "Success", **row} for i, row in enumerate(rows, start=1)
    ]


def make_delivery_rows(*payloads):
    texts = (
        payload if isinstance(payload, str) else json.dumps(payload)
        for payload in payloads
    )
    return [(i, 1, at(0), text) for i, text in enumerate(texts, start=1)]


def test_match_counts_are_limited_to_first_ten_films(run):
    candidates = [
        ("Tide", 1990, "tv", "tv"),
        (None, 1991),
        (" TIDE", 1992),
        *[("Fog", 1993)] * 8,
        ("Tide", 1994),
    ]
    counts = run(
        matching.count_request_matches,
        movie_requests=requests("Tide", "Fog", None),
        search_candidates=2 * make_capture_rows("Tide", *candidates),
    )
    assert_same_rows(
        counts, [(1, True, 10, 1, 1), (2, False, 0, 0, 0), (3, False, 0, 0, 0)]
    )


def test_ambiguous_titles_report_tiebreaker(run):
    candidates = [
        *make_capture_rows("Tide", ("Tide", 1990), ("Tide", 2010)),
        *make_capture_rows("Fog", ("fog", 2000), ("Fog", 2000), ("Fog", "")),
        *make_capture_rows("Rain", ("Rain", 2000), ("Rain", 2000)),
    ]
    request_rows = requests("Tide", "Tide", "Fog", "Rain")
    assert_same_rows(
        run(
            matching.find_ambiguous_titles,
            movie_requests=request_rows,
            search_candidates=candidates,
        ),
        [
            ("Tide", 2, 2, [2010, 1990], "film/Tide/2010", "year"),
            ("Fog", 1, 3, [2000, 0], "film/fog/2000", "rank"),
        ],
    )


def test_title_suggestion_prefers_smallest_edit_distance_then_latest_year(run):
    candidates = [
        *make_capture_rows(
            "Tid", ("Tidal", 2020), ("Tide", 1990), ("Tic", 2000), ("", 2021)
        ),
        *make_capture_rows("Fog", ("Fog", 2000), ("Frog", 2001)),
    ]
    suggested = run(
        matching.suggest_near_titles,
        movie_requests=requests("Tid", "Fog"),
        search_candidates=candidates,
    )
    assert_same_rows(suggested, [("Tid", 1, "Tic", "film/Tic/2000", 1)])


def test_falls_back_to_first_usable_candidate(run):
    recovered = run(
        matching.recover_with_runner_up,
        movie_requests=requests("Tide", "Fog"),
        search_candidates=[
            *make_capture_rows("Tide", ("Tide", 1990), ("Tide", 2010), ("Tide", 2000)),
            *make_capture_rows("Fog", ("Fog", 2000)),
        ],
        film_details=[
            make_film_detail_row(1, "film/Tide/2010"),
            make_film_detail_row(2, "film/Tide/2010", hour=1, gate_ok=False),
            make_film_detail_row(3, "film/Tide/1990"),
        ],
    )
    assert_same_rows(
        recovered, [(1, 3, 3, "film/Tide/1990", 1990), (2, 1, None, None, None)]
    )


def test_literal_and_url_encoded_spaces_map_to_same_search(run):
    assert_same_rows(
        run(
            demand.plan_distinct_searches,
            movie_requests=requests(None, "a b", "a%20b", "a b", "A b", ""),
        ),
        [
            (f"{STORED_SEARCH_PREFIX}a%20b", 3, 2, 2, ["a b", "a%20b"]),
            (f"{STORED_SEARCH_PREFIX}A%20b", 1, 1, 5, ["a b"]),
            (STORED_SEARCH_PREFIX, 1, 1, 6, [""]),
        ],
    )


def test_reverted_score_creates_new_version(run):
    rows = [
        make_film_detail_row(n, "a", n, n != 2, critic_score=score)
        for n, score in enumerate(["5%", " 5", "9", "101", "5"])
    ]
    assert_same_rows(
        run(films.film_score_history, film_details=[*rows, rows[0]]),
        [
            ("a", 1, 5, None, at(0), at(3), 2),
            ("a", 2, None, None, at(3), at(4), 1),
            ("a", 3, 5, None, at(4), None, 1),
        ],
    )


def test_diff_compares_consecutive_successful_results_exactly(run):
    rows = make_stored_records(
        {"movie_name": "Tide", "rating": "R"},
        {"movie_name": "Tide", "rating": "G", "status": "Error: timeout"},
        {"movie_name": " tide", "rating": "r", "genres": ""},
    )
    expected = [(3, "rating", "tide", 1, "R", "r"), (3, "genres", "tide", 1, None, "")]
    assert_same_rows(run(results.diff_stored_results, stored_movies=rows), expected)


def test_compaction_removes_only_exact_duplicates(run):
    rows = make_stored_records(
        *({"rating": rating} for rating in (None, "", "R", None, "r"))
    )
    compacted = run(results.compact_stored_movies, stored_movies=rows).select(
        "id", "rating", "last_id", "copies"
    )
    assert_same_rows(
        compacted, [(1, None, 4, 2), (2, "", 2, 1), (3, "R", 3, 1), (5, "r", 5, 1)]
    )


def test_films_are_ranked_by_critic_score_then_audience_score(run):
    scores = [
        ("a", "99", "1"),
        ("A", "80%", None),
        ("b", "80", "10"),
        ("c", "--", "99"),
    ]
    fields = "movie_name", "tomatometer_score", "audience_score"
    rows = make_stored_records(
        *(dict(zip(fields, film), genres="War, N/A,War") for film in scores)
    )
    expected = [("War", 1, 3, "b", 80, 10), ("War", 2, 2, "A", 80, None)]
    assert_same_rows(run(results.top_films_per_genre, stored_movies=rows), expected)


def test_stratified_sample_selects_lowest_hashes_per_status_class(run):
    # The SHA-256 hashes of IDs 1, 2, 3 and 4 start with 6b, d4, 4e and 4b, respectively.
    sample = run(
        results.sample_results_for_review,
        2,
        stored_movies=make_stored_records({}, {}, {}, {}, {"status": None}),
    )
    expected = [(4, "success", 4), (3, "success", 4), (5, "other", 1)]
    assert_same_rows(sample.select("id", "status_class", "class_rows"), expected)
