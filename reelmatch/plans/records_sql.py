"""DuckDB SQL equivalents of the jobs in `reelmatch.plans.records`."""

from reelmatch.plans.sql_parts import (
    FILM_COLUMNS,
    RECORDS,
    RESULT_COLUMNS,
    SUCCESSES,
    title_key_sql,
    strip_sql,
    utf16_length_sql,
)
from reelmatch.schemas import RESULT_FIELDS

_WIDTHS = f"""
widths AS (
    SELECT record_id, field_name, run_id, {utf16_length_sql("text")} AS actual_width,
           CASE WHEN field_name IN ('movie_name', 'genres') THEN 255
                WHEN field_name IN ('tomatometer_score', 'audience_score', 'rating', 'status') THEN 50
           END AS max_width
    FROM records UNPIVOT (text FOR field_name IN ({RESULT_COLUMNS}))
)"""

CONFORMED_RECORDS = f"""
WITH {RECORDS}
SELECT record_id, run_id, emitted_at, accepted, {RESULT_COLUMNS},
       CASE WHEN accepted
            THEN [k FOR k IN {sorted(RESULT_FIELDS)} IF NOT list_contains(keys, k)] END AS missing_keys,
       list_sort(list_distinct([k FOR k IN keys IF k NOT IN {RESULT_FIELDS}])) AS extra_keys
FROM conformed
"""

OVERSIZE_VALUES = (
    f"WITH {RECORDS}, {_WIDTHS} SELECT * FROM widths WHERE actual_width > max_width"
)

FILL_RATES = f"""
WITH {RECORDS}
SELECT run_id, field_name, count(*) AS successes,
       count(*) FILTER (text <> 'N/A' AND {strip_sql("text")} <> '') AS filled,
       count(*) FILTER (text = 'N/A') AS not_available,
       count(*) FILTER (text IS NULL OR {strip_sql("text")} = '') AS blank,
       filled / successes AS fill_rate
FROM (SELECT * FROM records WHERE status = 'Success')
    UNPIVOT INCLUDE NULLS (text FOR field_name IN ({FILM_COLUMNS}))
GROUP BY run_id, field_name
"""

STORED_RESULTS = f"""
WITH {RECORDS}
SELECT id, {RESULT_COLUMNS} FROM stored_movies
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stored_movies) + row_number() OVER (ORDER BY record_id),
       {RESULT_COLUMNS}
FROM records
"""

DATABASE_ROWS = f"""
WITH {RECORDS}, {_WIDTHS}
SELECT row_number() OVER (ORDER BY record_id) AS id, {RESULT_COLUMNS}
FROM records WHERE record_id NOT IN (SELECT record_id FROM widths WHERE actual_width > max_width)
"""

REPORT_ROWS = f"""
WITH {RECORDS}, {_WIDTHS},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY record_id) - 1 AS place
    FROM records WHERE record_id NOT IN (SELECT record_id FROM widths WHERE actual_width > 32767)
)
SELECT run_id,
       'movie_reviews_' || coalesce(strftime(started_at, '%Y%m%d_%H%M%S'), 'unknown')
           || CASE WHEN place >= 1048575 THEN '_' || (place // 1048575 + 1) ELSE '' END
           || '.xlsx' AS file_name,
       CAST(place % 1048575 + 2 AS INTEGER) AS sheet_row,
       {", ".join(f"coalesce({field}, '') AS {field}" for field in RESULT_FIELDS)}
FROM placed LEFT JOIN lookup_runs USING (run_id)
"""

FILM_CATALOG = f"""
WITH {RECORDS}, {SUCCESSES},
before AS (
    SELECT title_key, {RESULT_COLUMNS} FROM successes QUALIFY id = max(id) OVER (PARTITION BY title_key)
),
news AS (
    SELECT {title_key_sql("movie_name")} AS title_key, {RESULT_COLUMNS}
    FROM records WHERE status = 'Success' AND movie_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title_key ORDER BY emitted_at DESC, record_id DESC) = 1
),
changed AS (SELECT * FROM news EXCEPT SELECT * FROM before)
SELECT *, CASE WHEN title_key IN (SELECT title_key FROM before) THEN 'updated' ELSE 'inserted' END
          AS change_kind
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM before ANTI JOIN changed USING (title_key)
"""
