"""Per-site extraction settings: URL prefixes, selectors in priority order, and limits.

Selectors use the CSS syntax described in `reelmatch.formats.selectors`. To support a redesign or
another site, derive a profile with `dataclasses.replace`; jobs never hardcode selectors.
"""

from dataclasses import dataclass

from reelmatch.schemas import REVIEW_FIELDS, SINGLE_FIELDS


@dataclass(frozen=True, kw_only=True)
class SearchProfile:
    """Settings for building a title's search URL and limiting the results and reviews a lookup reads."""

    search_prefix: str
    result_limit: int = 10
    review_limit: int = 5
    year_attributes: tuple[str, ...] = ("releaseyear", "startyear", "endyear", "year")
    media_type: str = "movie"

    def __post_init__(self) -> None:
        if self.result_limit < 1:
            raise ValueError("result_limit must be at least 1")
        if not 0 <= self.review_limit <= len(REVIEW_FIELDS):
            raise ValueError(f"review_limit must be between 0 and {len(REVIEW_FIELDS)}")


@dataclass(frozen=True, kw_only=True)
class SiteProfile(SearchProfile):
    """Search settings plus the selectors for extracting fields from a site's stored HTML pages."""

    film_prefix: str

    # Search page selectors. A page without the category tab is not usable for a lookup.
    category_tab: str = "li[data-filter='movie']"
    result: str = "search-page-media-row[data-qa='data-row']"
    result_link: tuple[str, ...] = ("a[slot='title']", "a[data-qa='info-name']")
    result_year: tuple[str, ...] = (
        "span[data-qa='info-year']",
        "span[class*='year']",
        "span:first-text('(')",
    )

    # Film page selectors. `gate` selects a required element; None accepts every page with HTML.
    gate: str | None = "rt-text[slot='criticsScore']"
    tomatometer_score: tuple[str, ...] = (
        "rt-text[slot='criticsScore']",
        "[data-qa='tomatometer-score']",
        "score-board::attr(tomatometerscore)",
    )
    audience_score: tuple[str, ...] = (
        "rt-text[slot='audienceScore']",
        "[data-qa='audience-score']",
        "score-board::attr(audiencescore)",
    )
    storyline: tuple[str, ...] = (
        "rt-text[slot='content']",
        "div.synopsis-wrap rt-text[data-qa='synopsis-value']",
        "[data-qa='synopsis'], .synopsis, .plot-synopsis",
    )
    rating: tuple[str, ...] = (
        "rt-text[slot='metadataProp']",
        "div.category-wrap[data-qa='item'] rt-text[data-qa='item-value']",
        "[data-qa='rating'], .rating, .mpaa-rating",
    )
    genre_link: str = "rt-link[data-qa='item-value'][href*='genres:']"
    primary_review: str = "media-review-card-critic rt-text[data-qa='review-text']"
    fallback_reviews: tuple[str, ...] = (
        "div[data-qa='review-quote']",
        "blockquote",
        ".the_review",
        "p.review-quote",
        "div.review_quote",
        "p[data-qa='review-quote']",
        "div.review-text",
        "div.review__text",
    )

    @property
    def single_fields(self) -> dict[str, tuple[str, ...]]:
        """The selectors for each single-valued film field, keyed by field name."""
        return {field: getattr(self, field) for field in SINGLE_FIELDS}


STORED_SITE = SiteProfile(
    search_prefix="https://films.example.org/search?search=",
    film_prefix="https://films.example.org/m/",
)

CAPTURED_SITE = SearchProfile(search_prefix="https://reels.example.net/search?search=")
