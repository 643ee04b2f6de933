"""DuckDB reference queries for the `reelmatch.plans.lookups` jobs that need no HTML parsing or entity decoding."""

from reelmatch.plans.matching_sql import MATCHES, USABLE_FILMS

RUN_OUTCOMES = f"""
WITH {MATCHES}, {USABLE_FILMS},
outcomes AS (
    SELECT run_id,
           CASE WHEN movie_name IS NULL THEN 'invalid_request'
                WHEN capture_id IS NULL THEN 'search_failed'
                WHEN attempt_no IS NULL THEN 'no_match'
                WHEN detail_url IN (SELECT detail_url FROM usable_films) THEN 'success'
                ELSE 'detail_failed' END AS outcome
    FROM requests LEFT JOIN searches USING (search_url) LEFT JOIN winners USING (movie_name)
)
SELECT run_id, count(*) AS requests,
       count(*) FILTER (outcome = 'success') AS success,
       count(*) FILTER (outcome = 'detail_failed') AS detail_failed,
       count(*) FILTER (outcome = 'no_match') AS no_match,
       count(*) FILTER (outcome = 'search_failed') AS search_failed,
       count(*) FILTER (outcome = 'invalid_request') AS invalid_request,
       success / nullif(count(*), 0) AS success_share
FROM outcomes GROUP BY ROLLUP (run_id)
"""
