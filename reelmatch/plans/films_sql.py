"""DuckDB reference queries for the `reelmatch.plans.films` jobs that need no HTML entity decoding."""

from reelmatch.plans.sql_parts import title_key_sql, parse_score_sql

SCORE_HISTORY = f"""
WITH readings AS (
    SELECT DISTINCT detail_url, captured_at, detail_id,
           {parse_score_sql("critic_score")} AS critic_value, {parse_score_sql("audience_score")} AS audience_value
    FROM film_details WHERE gate_ok
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY detail_url ORDER BY captured_at, detail_id) AS place,
           place - row_number() OVER (PARTITION BY detail_url, critic_value, audience_value
                                      ORDER BY captured_at, detail_id) AS island
    FROM readings
),
versions AS (
    SELECT detail_url, critic_value, audience_value, min(place) AS place,
           min(captured_at) AS valid_from, count(*) AS readings
    FROM islands GROUP BY detail_url, critic_value, audience_value, island
)
SELECT detail_url, CAST(row_number() OVER by_time AS INTEGER) AS version_no, critic_value,
       audience_value, valid_from, lead(valid_from) OVER by_time AS valid_to, readings
FROM versions WINDOW by_time AS (PARTITION BY detail_url ORDER BY place)
"""

TITLE_ALIAS_GROUPS = f"""
WITH RECURSIVE listings AS (
    SELECT DISTINCT detail_url, {title_key_sql("title")} AS title_key FROM search_candidates
    WHERE media_type = 'movie' AND detail_url IS NOT NULL AND title_key <> ''
),
links AS (
    SELECT DISTINCT a.detail_url AS one, b.detail_url AS other
    FROM listings a JOIN listings b USING (title_key)
),
connected AS (
    SELECT one, other FROM links
    UNION
    SELECT c.one, l.other FROM connected c JOIN links l ON l.one = c.other
),
members AS (SELECT one AS detail_url, min(other) AS group_url FROM connected GROUP BY one),
sizes AS (
    SELECT group_url, count(DISTINCT detail_url) AS group_films, count(DISTINCT title_key) AS group_titles
    FROM members JOIN listings USING (detail_url) GROUP BY group_url
)
SELECT detail_url, group_url, group_films, group_titles FROM members JOIN sizes USING (group_url)
"""
