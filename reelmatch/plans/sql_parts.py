"""DuckDB SQL expressions and CTEs shared by the `*_sql` modules."""

from reelmatch.schemas import FILM_FIELDS, RESULT_FIELDS

FILM_COLUMNS = ", ".join(FILM_FIELDS)
RESULT_COLUMNS = ", ".join(RESULT_FIELDS)

_WHITESPACE_PATTERN = r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace from `expr`."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def title_key_sql(expr: str) -> str:
    """Return SQL that normalizes `expr` to a title key by stripping and lowercasing it."""
    return f"lower({strip_sql(expr)})"


def parse_score_sql(expr: str) -> str:
    """Return SQL that parses `expr` as a score from 0 to 100, yielding NULL if it is invalid."""
    score_expr = f"TRY_CAST(regexp_extract({strip_sql(expr)}, '^([0-9]{{1,3}})%?$', 1) AS INTEGER)"
    return f"CASE WHEN {score_expr} <= 100 THEN {score_expr} END"


def utf16_length_sql(expr: str) -> str:
    """Return SQL for the length of `expr` in UTF-16 code units."""
    return rf"CAST(length(regexp_replace({expr}, '[\x{{10000}}-\x{{10FFFF}}]', 'xx', 'g')) AS INTEGER)"


FETCHES = "fetches AS (SELECT DISTINCT * FROM site_pages)"

CURRENT_PAGES = """
current_pages AS (
    SELECT * FROM site_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
)"""

_FIELD_VALUES = ",\n".join(
    f"CASE WHEN list_contains(keys, '{field}') THEN body ->> '{field}'"
    f" WHEN accepted THEN '' END AS {field}"
    for field in RESULT_FIELDS
)

RECORDS = f"""
bodies AS (
    SELECT record_id, run_id, emitted_at,
           CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM (SELECT DISTINCT * FROM result_records)
),
conformed AS (
    SELECT record_id, run_id, emitted_at, accepted, keys, {_FIELD_VALUES}
    FROM (SELECT *, body IS NOT NULL AS accepted, json_keys(body) AS keys FROM bodies)
),
records AS (SELECT * FROM conformed WHERE accepted)"""

SUCCESSES = f"""
successes AS (
    SELECT *, {title_key_sql("movie_name")} AS title_key
    FROM stored_movies WHERE status = 'Success' AND movie_name IS NOT NULL
)"""
