"""DuckDB reference queries for the `reelmatch.plans.archive` jobs that need no HTML parsing."""

from reelmatch.plans.sql_parts import CURRENT_PAGES, FETCHES

CURRENT_SNAPSHOTS = f"""
WITH {CURRENT_PAGES}
SELECT url, page_id, fetched_at, http_status, redirect_url, sha256(html) AS html_sha256
FROM current_pages
"""

CHANGED_SNAPSHOTS = f"""
WITH {FETCHES},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, page_id)
            - row_number() OVER (PARTITION BY url, http_status, redirect_url, html
                                 ORDER BY fetched_at, page_id) AS island
    FROM fetches
)
SELECT first(page_id ORDER BY fetched_at, page_id) AS page_id, url, min(fetched_at) AS fetched_at,
       max(fetched_at) AS last_fetched_at, count(*) AS fetches
FROM islands GROUP BY url, http_status, redirect_url, html, island
"""

REDIRECT_ENDS = f"""
WITH RECURSIVE {CURRENT_PAGES},
redirects AS (SELECT url, redirect_url FROM current_pages WHERE redirect_url IS NOT NULL),
walks AS (
    SELECT url, redirect_url AS final_url, [url] AS passed FROM redirects
    UNION ALL
    SELECT w.url, r.redirect_url, list_append(w.passed, r.url)
    FROM walks w JOIN redirects r ON r.url = w.final_url WHERE NOT list_contains(w.passed, r.url)
),
ends AS (SELECT * FROM walks WHERE final_url NOT IN (SELECT url FROM redirects))
SELECT url, final_url, CAST(len(passed) AS INTEGER) AS hops,
       CASE WHEN final_url IS NULL THEN 'loop'
            WHEN final_url IN (SELECT url FROM site_pages) THEN 'stored' ELSE 'missing' END AS ending
FROM redirects LEFT JOIN ends USING (url)
"""
