"""Test that physical plans avoid unnecessary reads, parsing and shuffles."""

import re

import pytest

from reelmatch.operators import costly, keyed
from reelmatch.plans import extraction, films, lookups, matching


@pytest.fixture
def plan_of(spark, data_dir, configure, capsys, monkeypatch):
    """Return a function that captures a job's plan with auto-broadcast and small-input repartitioning disabled."""
    monkeypatch.setattr(costly, "MIN_BYTES_PER_CORE", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(job):
        job(spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    "job",
    [
        lookups.enrich_requests,
        extraction.extract_search_results,
        extraction.extract_ungated_film_records,
        extraction.extract_review_texts,
        extraction.extract_custom_link_records,
    ],
)
def test_pages_are_parsed_once_in_arrow_batches(plan_of, job):
    plan = plan_of(job)
    assert plan.count("page_fields(") == 1
    assert not re.search(
        "BatchEvalPython|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_lookup_shuffles_only_required_pages(plan_of):
    plan = plan_of(lookups.enrich_requests)
    pre_shuffle_plan = plan[plan.index("partial_max_by(html") :]
    assert re.search("BroadcastHashJoin .* LeftSemi", pre_shuffle_plan)


def test_pages_are_prefiltered_before_shuffle_when_urls_exceed_broadcast_limit(
    plan_of, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 0)
    post_shuffle_plan, pre_shuffle_plan = plan_of(lookups.enrich_requests).split(
        "partial_max_by(html"
    )
    assert re.search("BroadcastHashJoin .*_word.* LeftSemi", pre_shuffle_plan)
    assert re.search("SortMergeJoin .* LeftSemi", post_shuffle_plan)


def test_url_prefix_is_pushed_down_and_stale_pages_are_dropped_before_shuffle(plan_of):
    plan = plan_of(extraction.extract_genre_links)
    assert "StringStartsWith(url," in plan
    assert plan.count("Exchange") == 1 and "partial_max_by(html" in plan
    assert get_scanned_columns(plan) == {"url", "page_id", "fetched_at", "html"}


@pytest.mark.parametrize(
    "job",
    [
        lookups.total_run_outcomes,
        matching.recover_with_runner_up,
        films.film_score_history,
    ],
)
def test_unused_film_text_columns_are_pruned(plan_of, job):
    plan = plan_of(job)
    assert "gate_ok" in get_scanned_columns(plan)
    assert not get_scanned_columns(plan) & {
        "storyline",
        "primary_reviews",
        "fallback_reviews",
    }
    assert "Python" not in plan


def test_explain_unmatched_requests_does_not_shuffle_links_years_or_unrelated_titles(
    plan_of,
):
    plan = plan_of(matching.explain_unmatched_requests)
    assert not get_scanned_columns(plan) & {"detail_url", "attrs", "year_text"}
    assert re.search(r"Filter .*replace\(title#", plan)
    assert not re.search("Exchange hashpartitioning.*capture_id", plan)


def test_shortlist_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of(matching.shortlist_candidates)
    )
