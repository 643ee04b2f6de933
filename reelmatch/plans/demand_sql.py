"""DuckDB reference queries for the `reelmatch.plans.demand` jobs that return exact results."""

from reelmatch.plans.sql_parts import title_key_sql

DISTINCT_SEARCHES = f"""
SELECT 'https://films.example.org/search?search=' || replace(movie_name, ' ', '%20') AS search_url,
       count(*) AS requests, count(DISTINCT run_id) AS runs, min(request_id) AS first_request_id,
       list_sort(list(DISTINCT {title_key_sql("movie_name")})) AS title_keys
FROM movie_requests WHERE movie_name IS NOT NULL GROUP BY search_url
"""
