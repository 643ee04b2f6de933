"""The lookup done one name at a time over tables held in memory, to check the real one."""

from collections import defaultdict
from functools import cache
from typing import NamedTuple

from tests.support import slow_pages
from tests.support.compare import load

STORED_SEARCH_PREFIX = "https://films.example.org/search?search="
STORED_FILM_PREFIX = "https://films.example.org/m/"
CAPTURED_SEARCH_PREFIX = "https://reels.example.net/search?search="


def get_latest_by_key(rows, key, time, identity):
    return {
        row[key]: row
        for row in sorted(rows, key=lambda row: (row[time], row[identity]))
    }


@cache
def parsed_fetches(data_dir):
    once = {row["page_id"]: row for row in load(data_dir, "site_pages")}
    return [
        {**row, "root": slow_pages.parse_html(row["html"])} for row in once.values()
    ]


def load_current_pages(data_dir, prefix=""):
    pages = get_latest_by_key(parsed_fetches(data_dir), "url", "fetched_at", "page_id")
    return {url: page for url, page in pages.items() if url.startswith(prefix)}


def load_latest_film_details(data_dir):
    return get_latest_by_key(
        load(data_dir, "film_details"), "detail_url", "captured_at", "detail_id"
    )


def format_film_detail_fields(row):
    singles = [
        row[name] for name in ("critic_score", "audience_score", "storyline", "rating")
    ]
    lists = [row[name] for name in ("genres", "primary_reviews", "fallback_reviews")]
    return slow_pages.format_fields(singles, *lists)


class LookupResult(NamedTuple):
    outcome: str
    status: str
    url: str | None = None
    fields: tuple = ("N/A",) * 10

    @property
    def columns(self):
        return (*self.fields, self.status, self.outcome)


class ReferenceSite(NamedTuple):
    prefix: str
    results: dict
    films: dict

    def look_up(self, name):
        if name is None:
            return LookupResult("invalid_request", "Error: invalid request")
        url = self.prefix + name.replace(" ", "%20")
        if url not in self.results:
            return LookupResult("search_failed", "Error: search page unavailable", url)
        matches = sorted(
            (-year, rank, link)
            for rank, title, link, year in self.results[url][:10]
            if title is not None and title.strip().lower() == name.strip().lower()
        )
        if not matches:
            status = f"Error: No exact match found for movie '{name}' in search results"
            return LookupResult("no_match", status)
        link = matches[0][2]
        if link not in self.films:
            return LookupResult("detail_failed", "No exact match found", link)
        return LookupResult("success", "Success", link, self.films[link])


@cache
def stored_site(data_dir):
    return build_reference_site(parsed_fetches(data_dir))


def build_reference_site(fetches):
    roots = {
        url: page["root"]
        for url, page in get_latest_by_key(
            fetches, "url", "fetched_at", "page_id"
        ).items()
    }
    results = {
        url: slow_pages.extract_search_results(url, root)
        for url, root in roots.items()
        if root.all("li", data_filter="movie")
    }
    films = {
        u: slow_pages.extract_film_fields(root)
        for u, root in roots.items()
        if slow_pages.has_critics_score_element(root)
    }
    return ReferenceSite(STORED_SEARCH_PREFIX, results, films)


@cache
def captured_site(data_dir):
    captures = defaultdict(lambda: defaultdict(set))
    for row in load(data_dir, "search_candidates"):
        listed = captures[row["search_url"]][row["captured_at"], row["capture_id"]]
        if row["media_type"] == "movie":
            year = slow_pages.extract_year(dict(row["attrs"] or []), row["year_text"])
            listed.add((row["result_rank"], row["title"], row["detail_url"], year))
    results = {url: sorted(by_time[max(by_time)]) for url, by_time in captures.items()}
    readings = load_latest_film_details(data_dir)
    films = {
        url: format_film_detail_fields(row)
        for url, row in readings.items()
        if row["gate_ok"]
    }
    return ReferenceSite(CAPTURED_SEARCH_PREFIX, results, films)


def look_up_as_of_requests(data_dir):
    """Each request's result from the fetches up to its time, and the ids of its search and film page."""
    by_url, answers = defaultdict(list), []
    for page in sorted(
        parsed_fetches(data_dir), key=lambda row: (row["fetched_at"], row["page_id"])
    ):
        by_url[page["url"]].append(page)

    def last_fetch(url, time):
        return [page for page in by_url[url] if page["fetched_at"] <= time][-1:]

    for request_id, _, time, name in (
        row.values() for row in load(data_dir, "movie_requests")
    ):
        search = (
            []
            if name is None
            else last_fetch(STORED_SEARCH_PREFIX + name.replace(" ", "%20"), time)
        )
        matched = build_reference_site(search).look_up(name)
        film = (
            last_fetch(matched.url, time)
            if matched.outcome in ("detail_failed", "success")
            else []
        )
        page_ids = (pages[0]["page_id"] if pages else None for pages in (search, film))
        answers.append(
            (
                request_id,
                name,
                *build_reference_site(search + film).look_up(name).columns,
                *page_ids,
            )
        )
    return answers
