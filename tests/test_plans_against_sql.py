"""Test that every job expressible in SQL returns the same rows as DuckDB on clean and dirty data."""

import pytest

from reelmatch.plans import (
    demand,
    demand_sql,
    films,
    films_sql,
    lookups,
    lookups_sql,
    matching,
    matching_sql,
    results,
    results_sql,
)
from tests.support.compare import assert_matches_sql

JOBS_AND_SQL = {
    lookups.total_run_outcomes: lookups_sql.RUN_OUTCOMES,
    matching.shortlist_candidates: matching_sql.SHORTLISTS,
    matching.list_exact_matches: matching_sql.EXACT_MATCHES,
    matching.pick_newest_match: matching_sql.BEST_MATCHES,
    matching.count_request_matches: matching_sql.MATCH_COUNTS,
    matching.explain_unmatched_requests: matching_sql.UNMATCHED_REASONS,
    matching.find_ambiguous_titles: matching_sql.AMBIGUOUS_TITLES,
    matching.compare_result_limits: matching_sql.RESULT_LIMIT_EFFECTS,
    matching.suggest_near_titles: matching_sql.NEAREST_TITLES,
    matching.match_similar_titles: matching_sql.SIMILAR_TITLES,
    matching.recover_with_runner_up: matching_sql.FALLBACK_MATCHES,
    matching.match_as_of_request_time: matching_sql.MATCHES_AS_OF_REQUEST,
    matching.track_winner_changes: matching_sql.BEST_MATCH_CHANGES,
    films.film_score_history: films_sql.SCORE_HISTORY,
    films.group_title_aliases: films_sql.TITLE_ALIAS_GROUPS,
    results.compact_stored_movies: results_sql.DEDUPLICATED_RESULTS,
    results.export_results_as_text: results_sql.TEXT_EXPORTS,
    results.diff_stored_results: results_sql.RESULT_CHANGES,
    results.summarize_scores_by_genre_and_rating: results_sql.SCORES_BY_GENRE_AND_RATING,
    results.top_films_per_genre: results_sql.BEST_FILMS_PER_GENRE,
    results.sample_results_for_review: results_sql.STATUS_SAMPLE,
    results.estimate_field_lengths: results_sql.FIELD_LENGTHS,
    demand.plan_distinct_searches: demand_sql.DISTINCT_SEARCHES,
}


@pytest.mark.parametrize("job", JOBS_AND_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, any_data_dir, job):
    assert_matches_sql(job(spark, any_data_dir), JOBS_AND_SQL[job], any_data_dir)
