"""Compare jobs that read markup, entities or workbooks with row-by-row reference implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from urllib.parse import urljoin

import pytest

from reelmatch.plans import demand, extraction, films, lookups
from tests.support import slow_lookup, slow_pages
from tests.support.compare import assert_same_rows, load, collect_rows
from tests.support.slow_lookup import STORED_FILM_PREFIX, STORED_SEARCH_PREFIX


def load_page_roots(data_dir, prefix=""):
    return [
        (url, page["root"])
        for url, page in slow_lookup.load_current_pages(data_dir, prefix).items()
    ]


def look_up_requests(data_dir, site):
    return [
        (row, site.look_up(row["movie_name"]))
        for row in load(data_dir, "movie_requests")
    ]


def test_enrich_requests(spark, any_data_dir):
    lookup_results = look_up_requests(
        any_data_dir, slow_lookup.stored_site(any_data_dir)
    )
    expected = [
        (row["request_id"], row["movie_name"], *result.columns)
        for row, result in lookup_results
    ]
    assert len({result.outcome for _, result in lookup_results}) == 5
    assert_same_rows(lookups.enrich_requests(spark, any_data_dir), expected)


def test_enrich_requests_following_redirects(spark, any_data_dir):
    redirects = {
        url: page["redirect_url"]
        for url, page in slow_lookup.load_current_pages(any_data_dir).items()
    }

    def resolve_url(url):
        for _ in redirects:
            if redirects.get(url) is None:
                return url
            url = redirects[url]

    site = slow_lookup.stored_site(any_data_dir)
    search_results, film_records = (
        {url: pages[resolve_url(url)] for url in redirects if resolve_url(url) in pages}
        for pages in (site.results, site.films)
    )
    assert len(film_records) > len(site.films)
    lookup_results = look_up_requests(
        any_data_dir, site._replace(results=search_results, films=film_records)
    )
    expected = [
        (row["request_id"], row["movie_name"], *result.columns)
        for row, result in lookup_results
    ]
    assert_same_rows(
        lookups.enrich_requests_following_redirects(spark, any_data_dir), expected
    )


def test_list_stale_films(spark, any_data_dir):
    pages = slow_lookup.load_current_pages(any_data_dir)
    request_times = defaultdict(list)
    for row, result in look_up_requests(
        any_data_dir, slow_lookup.stored_site(any_data_dir)
    ):
        if result.outcome == "success":
            request_times[result.url, pages[result.url]["fetched_at"]].append(
                row["requested_at"]
            )
    expected = [
        (url, fetched_at, len(times), stale_count, max(times))
        for (url, fetched_at), times in request_times.items()
        if (
            stale_count := sum(time - fetched_at > timedelta(days=14) for time in times)
        )
    ]
    assert expected
    assert_same_rows(lookups.list_stale_films(spark, any_data_dir), expected)


def test_enrich_captured_requests(spark, any_data_dir):
    lookup_results = look_up_requests(
        any_data_dir, slow_lookup.captured_site(any_data_dir)
    )
    expected = [
        (row["request_id"], row["movie_name"], *result.columns)
        for row, result in lookup_results
    ]
    assert_same_rows(lookups.enrich_captured_requests(spark, any_data_dir), expected)


@pytest.mark.parametrize(
    "job", [lookups.enrich_requests, lookups.enrich_captured_requests]
)
def test_lookup_results_are_unchanged_without_url_broadcast(
    spark, data_dir, tiny_tasks, monkeypatch, job
):
    expected = collect_rows(job(spark, data_dir))
    monkeypatch.setattr("reelmatch.operators.keyed.MAX_BROADCAST_KEYS", 0)
    assert_same_rows(job(spark, data_dir), expected)


def test_list_fetch_backlog(spark, any_data_dir):
    pages = slow_lookup.load_current_pages(any_data_dir)
    backlog = defaultdict(list)
    for row, result in look_up_requests(
        any_data_dir, slow_lookup.stored_site(any_data_dir)
    ):
        if result.url and result.outcome != "success":
            kind = "search" if result.outcome == "search_failed" else "film"
            backlog[result.url, kind].append(row["requested_at"])

    def get_reason(url):
        return (
            "missing"
            if url not in pages
            else "moved" if pages[url]["redirect_url"] else "unusable"
        )

    expected = [
        (url, kind, get_reason(url), len(times), min(times))
        for (url, kind), times in backlog.items()
    ]
    assert_same_rows(lookups.list_fetch_backlog(spark, any_data_dir), expected)


def test_resume_stopped_runs(spark, any_data_dir):
    completed_counts = {
        run["run_id"]: run["done_before_stop"]
        for run in load(any_data_dir, "lookup_runs")
    }
    lookup_results = look_up_requests(
        any_data_dir, slow_lookup.captured_site(any_data_dir)
    )
    positions, expected = Counter(), []
    for row, result in sorted(lookup_results, key=lambda pair: pair[0]["request_id"]):
        run_id = row["run_id"]
        positions[run_id] += 1
        if (
            completed_counts.get(run_id) is not None
            and positions[run_id] > completed_counts[run_id]
        ):
            expected.append(
                (
                    row["request_id"],
                    run_id,
                    positions[run_id],
                    row["movie_name"],
                    *result.columns,
                )
            )
    assert expected
    assert_same_rows(lookups.resume_stopped_runs(spark, any_data_dir), expected)


def test_retry_failed_lookups(spark, any_data_dir):
    site = slow_lookup.captured_site(any_data_dir)
    expected = []
    for row in load(any_data_dir, "stored_movies"):
        result = site.look_up(row["movie_name"])
        if row["status"] != "Success" and result.outcome == "success":
            expected.append(
                (row["id"], row["movie_name"], *result.fields, "Success", True)
            )
        else:
            expected.append((*row.values(), False))
    assert_same_rows(lookups.retry_failed_lookups(spark, any_data_dir), expected)


def test_extract_search_results(spark, any_data_dir):
    expected = [
        (url, *result)
        for url, root in load_page_roots(any_data_dir, STORED_SEARCH_PREFIX)
        for result in slow_pages.extract_search_results(url, root)
    ]
    assert_same_rows(extraction.extract_search_results(spark, any_data_dir), expected)


def test_extract_result_attributes(spark, any_data_dir):
    expected = [
        (
            url,
            rank,
            name,
            value,
            slow_pages.extract_attribute_year(node.attrs) is not None,
        )
        for url, root in load_page_roots(any_data_dir, STORED_SEARCH_PREFIX)
        for rank, node in enumerate(slow_pages.find_result_nodes(root), 1)
        for name, value in node.attrs.items()
    ]
    assert_same_rows(
        extraction.extract_result_attributes(spark, any_data_dir), expected
    )


def test_extract_film_records(spark, any_data_dir):
    expected = [
        (url, *fields)
        for url, fields in slow_lookup.stored_site(any_data_dir).films.items()
    ]
    assert_same_rows(extraction.extract_film_records(spark, any_data_dir), expected)


def test_extract_ungated_film_records(spark, any_data_dir):
    records = [
        (url, *slow_pages.extract_film_fields(root))
        for url, root in load_page_roots(any_data_dir, STORED_FILM_PREFIX)
        if not slow_pages.has_critics_score_element(root)
    ]
    expected = [
        (*row, 10 - row.count("N/A")) for row in records if row.count("N/A") < 10
    ]
    assert_same_rows(
        extraction.extract_ungated_film_records(spark, any_data_dir), expected
    )


def test_extract_raw_film_fields(spark, any_data_dir):
    expected = [
        (url, field, *extracted)
        for url, root in load_page_roots(any_data_dir, STORED_FILM_PREFIX)
        for field, extracted in slow_pages.single_fields(root).items()
    ]
    assert_same_rows(extraction.extract_raw_film_fields(spark, any_data_dir), expected)


def test_extract_genre_links(spark, any_data_dir):
    expected = [
        (url, position, node.text(), node.attrs["href"])
        for url, root in load_page_roots(any_data_dir, STORED_FILM_PREFIX)
        for position, node in enumerate(slow_pages.find_genre_nodes(root), 1)
    ]
    assert_same_rows(extraction.extract_genre_links(spark, any_data_dir), expected)


def test_extract_review_texts(spark, any_data_dir):
    expected = [
        (url, selector_no, hit_no, text)
        for url, root in load_page_roots(any_data_dir, STORED_FILM_PREFIX)
        for selector_no, texts in enumerate(slow_pages.extract_review_lists(root))
        for hit_no, text in enumerate(texts, 1)
    ]
    assert_same_rows(extraction.extract_review_texts(spark, any_data_dir), expected)


def test_extract_with_custom_profile(spark, any_data_dir):
    expected = []
    for page in load(any_data_dir, "pages"):
        root = slow_pages.parse_html(page["html"])
        headings, paragraphs = (
            root.in_page_order(*(article.all(tag) for article in root.all("article")))
            for tag in ("h1", "p")
        )
        nodes = [
            slow_pages.first(headings, root.all("title")),
            slow_pages.first(root.all("p", "summary"), paragraphs),
            slow_pages.first(root.all("div", "ad")),
            slow_pages.first(root.all("footer")),
        ]
        texts = [slow_pages.clean(node and node.text()) or "N/A" for node in nodes]
        expected.append((page["page_id"], *texts, len(paragraphs)))
    assert_same_rows(
        extraction.extract_with_custom_profile(spark, any_data_dir), expected
    )


def test_extract_custom_link_records(spark, any_data_dir):
    expected = []
    for page in load(any_data_dir, "pages"):
        root = slow_pages.parse_html(page["html"])
        for position, item in enumerate(
            [li for nav in root.all("nav") for li in nav.all("li")], 1
        ):
            link = slow_pages.first(item.all("a", rel="bookmark"), item.all("a"))
            href = link.attrs["href"]
            target_url = page["url"] and urljoin(page["url"], href)
            expected.append((page["page_id"], position, link.text(), href, target_url))
    assert_same_rows(
        extraction.extract_custom_link_records(spark, any_data_dir), expected
    )


def test_clean_film_details(spark, any_data_dir):
    expected = [
        (
            (url, True, *slow_lookup.format_film_detail_fields(row)[:5])
            if row["gate_ok"]
            else (url, False, *["N/A"] * 5)
        )
        for url, row in slow_lookup.load_latest_film_details(any_data_dir).items()
    ]
    assert_same_rows(films.clean_film_details(spark, any_data_dir), expected)


def test_fill_review_slots(spark, any_data_dir):
    expected = [
        (
            url,
            *slow_lookup.format_film_detail_fields(row)[5:],
            *map(
                len,
                slow_pages.select_reviews(
                    row["primary_reviews"], row["fallback_reviews"]
                ),
            ),
        )
        for url, row in slow_lookup.load_latest_film_details(any_data_dir).items()
        if row["gate_ok"]
    ]
    assert_same_rows(films.fill_review_slots(spark, any_data_dir), expected)


def test_estimate_distinct_titles(spark, large_data_dir):
    names_by_day = defaultdict(list)
    for row in load(large_data_dir, "movie_requests"):
        names_by_day[row["requested_at"].date()].append(row["movie_name"])
    estimates = sorted(
        collect_rows(demand.estimate_distinct_titles(spark, large_data_dir))
    )
    assert [row[:2] for row in estimates] == [
        (day, len(names_by_day[day])) for day in sorted(names_by_day)
    ]
    cumulative_titles = set()
    for day, _, daily_estimate, cumulative_estimate in estimates:
        titles = {
            name.strip().lower() for name in names_by_day[day] if name is not None
        }
        cumulative_titles |= titles
        assert abs(daily_estimate - len(titles)) <= max(1, 0.03 * len(titles))
        assert abs(cumulative_estimate - len(cumulative_titles)) <= max(
            1, 0.03 * len(cumulative_titles)
        )


def test_estimate_frequent_titles(spark, large_data_dir):
    names = [row["movie_name"] for row in load(large_data_dir, "movie_requests")]
    counts = Counter(name.strip().lower() for name in names if name is not None)
    estimates = collect_rows(demand.estimate_frequent_titles(spark, large_data_dir))
    frequent_titles = {
        title for title, count in counts.items() if count >= 0.004 * counts.total()
    }
    assert frequent_titles <= {title for title, _, _ in estimates}
    for title, estimate, non_null_count in estimates:
        assert non_null_count == counts.total()
        assert counts[title] >= 0.002 * non_null_count
        assert abs(estimate - counts[title]) <= 0.001 * non_null_count
