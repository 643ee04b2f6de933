"""Test result and demand aggregations on empty and minimal inputs."""

from reelmatch.operators import demand, results
from reelmatch.schemas import RESULT_FIELDS
from tests.support.compare import assert_same_rows
from tests.support.rows import at, make_request_row, table


def test_summaries_handle_empty_input(spark):
    empty_df = table(spark, "stored_movies", [])
    expected_total = (None, None, 0, None, None, None)
    assert_same_rows(results.scores_by_genre_and_rating(empty_df), [expected_total])
    expected_stats = [(field, 0, None, None, None, None) for field in RESULT_FIELDS]
    assert_same_rows(results.compute_field_length_stats(empty_df), expected_stats)


def test_film_is_counted_once_per_subtotal(spark):
    film = {"movie_name": "Tide", "status": "Success", "tomatometer_score": "80%"}
    rows = [
        {**film, "id": 1, "genres": "Western", "rating": "G"},
        {**film, "id": 2, "genres": " Drama, , Crime,Drama", "audience_score": " 70"},
        {**film, "id": 3, "status": "Error: timeout"},
    ]
    expected = [
        (genre, rating, 1, 80.0, 70.0, -10.0)
        for genre in ("Drama", "Crime", None)
        for rating in ("N/A", None)
    ]
    summary = results.scores_by_genre_and_rating(table(spark, "stored_movies", rows))
    assert_same_rows(summary, expected)


def test_title_counts_include_blank_names_and_exclude_nulls(spark):
    rows = [
        make_request_row(1, None),
        make_request_row(2, " ", 24),
        make_request_row(3, "", 47),
        make_request_row(4, "A", 72),
    ]
    requests = table(spark, "movie_requests", rows)
    expected_by_day = [
        (at(0).date(), 1, 0, 0),
        (at(24).date(), 2, 1, 1),
        (at(72).date(), 1, 1, 2),
    ]
    assert_same_rows(demand.approx_distinct_titles_by_day(requests), expected_by_day)
    assert_same_rows(demand.find_frequent_titles(requests), [("", 2, 3), ("a", 1, 3)])
    assert_same_rows(
        demand.find_frequent_titles(requests.where("movie_name IS NULL")), []
    )
