"""Schemas for the input tables and lookup results."""

REVIEW_FIELDS = ("review_1", "review_2", "review_3", "review_4", "review_5")
SINGLE_FIELDS = ("tomatometer_score", "audience_score", "storyline", "rating")
FILM_FIELDS = (*SINGLE_FIELDS, "genres", *REVIEW_FIELDS)
RESULT_FIELDS = ("movie_name", *FILM_FIELDS, "status")

REPORT_HEADERS = {field: field.replace("_", " ").title() for field in RESULT_FIELDS}

# Widths of the database columns in UTF-16 code units. The other result fields are unlimited.
COLUMN_WIDTHS = {
    "movie_name": 255,
    "tomatometer_score": 50,
    "audience_score": 50,
    "rating": 50,
    "genres": 255,
    "status": 50,
}

# Downstream consumers depend on these exact strings. Despite its wording, STATUS_DETAIL_FAILED means
# the title matched but its film page failed; true no-match statuses start with STATUS_NO_MATCH_PREFIX.
NOT_AVAILABLE = "N/A"
STATUS_SUCCESS = "Success"
STATUS_DETAIL_FAILED = "No exact match found"
STATUS_NO_MATCH = "Error: No exact match found for movie '%s' in search results"
STATUS_NO_MATCH_PREFIX = "Error: No exact match found for movie"
STATUS_SEARCH_FAILED = "Error: search page unavailable"
STATUS_INVALID_REQUEST = "Error: invalid request"

OUTCOMES = ("success", "detail_failed", "no_match", "search_failed", "invalid_request")

HTTP_OK = 200

# Sort keys for selecting the latest row per URL: timestamp, then highest id as the tiebreaker.
FETCH_ORDER = ("fetched_at", "page_id")
CAPTURE_ORDER = ("captured_at", "capture_id")
DETAIL_ORDER = ("captured_at", "detail_id")


def string_columns_ddl(fields: tuple[str, ...]) -> str:
    """Return a DDL fragment that declares `fields` as string columns."""
    return ", ".join(f"{field} string" for field in fields)


_UPLOAD_SCHEMA = "file_id bigint, run_id bigint, file_path string, file_bytes binary"

INPUT_SCHEMAS = {
    "lookup_runs": (
        "run_id bigint, started_at timestamp_ntz, manual_recipients array<string>,"
        " intake string, done_before_stop int"
    ),
    "request_workbooks": _UPLOAD_SCHEMA,
    "recipient_workbooks": _UPLOAD_SCHEMA,
    "movie_requests": (
        "request_id bigint, run_id bigint, requested_at timestamp_ntz, movie_name string"
    ),
    "site_pages": (
        "page_id bigint, url string, fetched_at timestamp_ntz, http_status int,"
        " redirect_url string, html string"
    ),
    "search_candidates": (
        "capture_id bigint, search_url string, captured_at timestamp_ntz, result_rank int,"
        " media_type string, title string, detail_url string, attrs map<string,string>,"
        " year_text string"
    ),
    "film_details": (
        "detail_id bigint, detail_url string, captured_at timestamp_ntz, gate_ok boolean,"
        " critic_score string, audience_score string, storyline string, rating string,"
        " genres array<string>, primary_reviews array<string>, fallback_reviews array<string>,"
        " read_error string"
    ),
    "stored_movies": f"id bigint, {string_columns_ddl(RESULT_FIELDS)}",
    "result_records": "record_id bigint, run_id bigint, emitted_at timestamp_ntz, payload string",
    "pages": "page_id bigint, url string, html string",
}
