"""DuckDB SQL equivalents of the jobs in `reelmatch.plans.results`."""

from reelmatch.plans.sql_parts import (
    FILM_COLUMNS,
    RESULT_COLUMNS,
    SUCCESSES,
    parse_score_sql,
    strip_sql,
    utf16_length_sql,
)

_FILMS = f"""
{SUCCESSES},
films AS (
    SELECT id, movie_name, coalesce(nullif({strip_sql("rating")}, ''), 'N/A') AS rating,
           {parse_score_sql("tomatometer_score")} AS critic_value,
           {parse_score_sql("audience_score")} AS audience_value,
           list_distinct([nullif({strip_sql("g")}, '') FOR g IN string_split(genres, ',')]) AS genre_list
    FROM successes QUALIFY id = max(id) OVER (PARTITION BY title_key)
)"""

_MEANS = """
count(*) AS films, avg(critic_value) AS mean_critic, avg(audience_value) AS mean_audience,
avg(audience_value - critic_value) AS mean_gap"""

DEDUPLICATED_RESULTS = f"""
SELECT min(id) AS id, {RESULT_COLUMNS}, max(id) AS last_id, count(*) AS copies
FROM stored_movies GROUP BY {RESULT_COLUMNS}
"""

TEXT_EXPORTS = f"SELECT unnest(['csv', 'json']) AS file_format, id, {RESULT_COLUMNS} FROM stored_movies"

RESULT_CHANGES = f"""
WITH {SUCCESSES}
SELECT id, field_name, title_key, lag(id) OVER by_id AS previous_id,
       lag(new_value) OVER by_id AS old_value, new_value
FROM successes UNPIVOT INCLUDE NULLS (new_value FOR field_name IN ({FILM_COLUMNS}))
WINDOW by_id AS (PARTITION BY title_key, field_name ORDER BY id)
QUALIFY previous_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

SCORES_BY_GENRE_AND_RATING = f"""
WITH {_FILMS}
SELECT genre, rating, {_MEANS}
FROM (SELECT *, unnest(CASE WHEN len(genre_list) > 0 THEN genre_list ELSE ['N/A'] END) AS genre FROM films)
GROUP BY genre, ROLLUP (rating)
UNION ALL
SELECT NULL, rating, {_MEANS} FROM films GROUP BY ROLLUP (rating)
"""

BEST_FILMS_PER_GENRE = f"""
WITH {_FILMS}
SELECT genre,
       CAST(row_number() OVER (PARTITION BY genre
            ORDER BY critic_value DESC, audience_value DESC NULLS LAST, id) AS INTEGER) AS genre_rank,
       id, movie_name, critic_value, audience_value
FROM (SELECT *, unnest(genre_list) AS genre FROM films)
WHERE genre <> 'N/A' AND critic_value IS NOT NULL
QUALIFY genre_rank <= 10
"""

STATUS_SAMPLE = """
SELECT id,
       CASE WHEN status = 'Success' THEN 'success'
            WHEN status = 'No exact match found' THEN 'detail_failed'
            WHEN starts_with(status, 'Error: No exact match found for movie') THEN 'no_match'
            ELSE 'other' END AS status_class,
       movie_name, status, count(*) OVER (PARTITION BY status_class) AS class_rows
FROM stored_movies
QUALIFY row_number() OVER (PARTITION BY status_class ORDER BY sha256(CAST(id AS VARCHAR))) <= 50
"""

FIELD_LENGTHS = f"""
SELECT field_name, count(width) AS value_count, quantile_disc(width, 0.5) AS p50,
       quantile_disc(width, 0.9) AS p90, quantile_disc(width, 0.99) AS p99, max(width) AS max_length
FROM (SELECT field_name, {utf16_length_sql("text")} AS width
      FROM stored_movies UNPIVOT INCLUDE NULLS (text FOR field_name IN ({RESULT_COLUMNS})))
GROUP BY field_name
"""
