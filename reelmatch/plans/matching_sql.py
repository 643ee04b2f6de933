"""DuckDB SQL equivalents of the jobs in `reelmatch.plans.matching`."""

from reelmatch.plans.sql_parts import title_key_sql, strip_sql

_ATTRIBUTE_YEARS = ", ".join(
    f"CASE WHEN regexp_full_match(attrs['{name}'], '[0-9]+')"
    f" AND TRY_CAST(attrs['{name}'] AS BIGINT) > 1900 THEN TRY_CAST(attrs['{name}'] AS BIGINT) END"
    for name in ("releaseyear", "startyear", "endyear", "year")
)

MATCHES = f"""
listed AS (
    SELECT DISTINCT search_url, captured_at, capture_id, result_rank, media_type, detail_url,
           {strip_sql("title")} AS title, {title_key_sql("title")} AS title_key,
           coalesce({_ATTRIBUTE_YEARS},
                    TRY_CAST(regexp_extract(year_text, '[0-9]{{4}}') AS BIGINT), 0) AS release_year
    FROM search_candidates
),
captures AS (SELECT DISTINCT search_url, captured_at, capture_id FROM listed),
searches AS (
    SELECT * FROM captures
    QUALIFY row_number() OVER (PARTITION BY search_url ORDER BY captured_at DESC, capture_id DESC) = 1
),
captured_films AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY search_url, captured_at, capture_id ORDER BY result_rank) AS INTEGER) AS film_rank
    FROM listed WHERE media_type = 'movie'
),
films AS (SELECT * FROM captured_films JOIN searches USING (search_url, captured_at, capture_id)),
shortlist AS (SELECT * FROM films WHERE film_rank <= 10 AND title IS NOT NULL),
requests AS (
    SELECT *, {title_key_sql("movie_name")} AS title_key,
           'https://reels.example.net/search?search=' || replace(movie_name, ' ', '%20') AS search_url
    FROM movie_requests
),
names AS (
    SELECT movie_name, title_key, search_url, count(*) AS requests
    FROM requests WHERE movie_name IS NOT NULL GROUP BY ALL
),
matches AS (
    SELECT movie_name, result_rank, title, detail_url, release_year,
           CAST(row_number() OVER (
               PARTITION BY movie_name ORDER BY release_year DESC, result_rank) AS INTEGER) AS attempt_no
    FROM names JOIN shortlist USING (search_url, title_key)
),
winners AS (SELECT * FROM matches WHERE attempt_no = 1)"""

USABLE_FILMS = """
usable_films AS (
    SELECT detail_url FROM film_details
    QUALIFY gate_ok
        AND row_number() OVER (PARTITION BY detail_url ORDER BY captured_at DESC, detail_id DESC) = 1
)"""

_CAPTURE_BEST_MATCHES = """
capture_winners AS (
    SELECT search_url, captured_at, capture_id, title_key, detail_url, release_year
    FROM captured_films WHERE film_rank <= 10
    QUALIFY row_number() OVER (PARTITION BY search_url, captured_at, capture_id, title_key
                               ORDER BY release_year DESC, result_rank) = 1
)"""

SHORTLISTS = f"""
WITH {MATCHES}
SELECT search_url, film_rank, result_rank, title, detail_url, release_year FROM shortlist
"""

EXACT_MATCHES = f"""
WITH {MATCHES}
SELECT request_id, result_rank, title, detail_url, release_year
FROM requests JOIN matches USING (movie_name)
"""

BEST_MATCHES = f"""
WITH {MATCHES}
SELECT request_id, movie_name, result_rank, title, detail_url, release_year
FROM requests LEFT JOIN winners USING (movie_name)
"""

MATCH_COUNTS = f"""
WITH {MATCHES}
SELECT request_id, s.search_url IS NOT NULL AS searched,
       CAST(count(film_rank) AS INTEGER) AS examined,
       CAST(count(film_rank) - count(title) AS INTEGER) AS skipped,
       CAST(count(*) FILTER (f.title_key = r.title_key) AS INTEGER) AS exact_matches
FROM requests r
LEFT JOIN searches s ON s.search_url = r.search_url
LEFT JOIN (SELECT * FROM films WHERE film_rank <= 10) f ON f.search_url = r.search_url
GROUP BY ALL
"""

UNMATCHED_REASONS = f"""
WITH {MATCHES},
agreeing AS (
    SELECT search_url, title_key,
           min(result_rank) FILTER (media_type = 'movie') AS as_film,
           min(result_rank) FILTER (media_type IS DISTINCT FROM 'movie') AS as_other
    FROM listed JOIN searches USING (search_url, captured_at, capture_id) GROUP BY ALL
)
SELECT request_id, movie_name,
       CASE WHEN movie_name IS NULL THEN 'null_name' WHEN capture_id IS NULL THEN 'no_search'
            WHEN as_film IS NOT NULL THEN 'beyond_limit' WHEN as_other IS NOT NULL THEN 'other_media'
            ELSE 'not_listed' END AS reason,
       coalesce(as_film, as_other) AS result_rank
FROM (SELECT * FROM requests ANTI JOIN winners USING (movie_name))
LEFT JOIN searches USING (search_url) LEFT JOIN agreeing USING (search_url, title_key)
"""

AMBIGUOUS_TITLES = f"""
WITH {MATCHES}
SELECT movie_name, requests, CAST(count(DISTINCT m.detail_url) AS INTEGER) AS films,
       list(DISTINCT m.release_year ORDER BY m.release_year DESC) AS release_years,
       w.detail_url AS winner_url,
       CASE WHEN bool_or(m.release_year = w.release_year AND m.detail_url IS DISTINCT FROM w.detail_url)
            THEN 'rank' ELSE 'year' END AS decided_by
FROM names JOIN matches m USING (movie_name) JOIN winners w USING (movie_name)
GROUP BY movie_name, requests, w.detail_url HAVING count(DISTINCT m.detail_url) > 1
"""

RESULT_LIMIT_EFFECTS = f"""
WITH {MATCHES},
limits AS (SELECT CAST(range AS INTEGER) AS result_limit FROM range(1, 31)),
limited AS (
    SELECT result_limit, movie_name, first(result_rank ORDER BY release_year DESC, result_rank) AS here
    FROM names JOIN films USING (search_url, title_key) JOIN limits ON film_rank <= result_limit
    GROUP BY ALL
),
compared AS (
    SELECT result_limit, requests, here, result_rank AS usual
    FROM limits LEFT JOIN limited USING (result_limit)
    LEFT JOIN names USING (movie_name) LEFT JOIN winners USING (movie_name)
)
SELECT result_limit,
       CAST(coalesce(sum(requests), 0) AS BIGINT) AS matched,
       CAST(coalesce(sum(requests) FILTER (usual IS NULL), 0) AS BIGINT) AS gained,
       (SELECT count(*) FROM requests JOIN winners USING (movie_name)) - matched + gained AS lost,
       CAST(coalesce(sum(requests) FILTER (here <> usual), 0) AS BIGINT) AS changed
FROM compared GROUP BY result_limit
"""

# DuckDB's levenshtein counts bytes, so both strings are first re-encoded with one byte per character.
NEAREST_TITLES = f"""
WITH {MATCHES},
pairs AS (
    SELECT movie_name, requests, title, detail_url, release_year, result_rank,
           regexp_extract_all(n.title_key, '(?s).') AS a, regexp_extract_all(s.title_key, '(?s).') AS b,
           list_distinct(a || b) AS alphabet
    FROM (SELECT * FROM names ANTI JOIN winners USING (movie_name)) n JOIN shortlist s USING (search_url)
    WHERE title <> ''
)
SELECT movie_name, requests, title AS suggested_title, detail_url,
       CAST(levenshtein(
           coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN a], ''), ''),
           array_to_string([chr(list_position(alphabet, c)) FOR c IN b], '')) AS INTEGER) AS edit_distance
FROM pairs
QUALIFY row_number() OVER (
    PARTITION BY movie_name ORDER BY edit_distance, release_year DESC, result_rank) = 1
"""

SIMILAR_TITLES = f"""
WITH titles AS (
    SELECT DISTINCT {title_key_sql("title")} AS text FROM search_candidates WHERE media_type = 'movie'
),
names AS (SELECT {title_key_sql("movie_name")} AS text FROM movie_requests EXCEPT SELECT text FROM titles),
sets AS (
    SELECT *, list_distinct([substring(text, i, 3) FOR i IN range(1, length(text) - 1)]) AS trigrams
    FROM (SELECT text, true AS is_title FROM titles UNION ALL SELECT text, false FROM names)
),
uses AS (SELECT text, is_title, len(trigrams) AS size, unnest(trigrams) AS trigram FROM sets)
SELECT n.text AS name_key, t.text AS title_key, count(*) / (n.size + t.size - count(*)) AS similarity
FROM uses n JOIN uses t USING (trigram) WHERE t.is_title AND NOT n.is_title
GROUP BY n.text, t.text, n.size, t.size HAVING similarity >= 0.7
"""

FALLBACK_MATCHES = f"""
WITH {MATCHES}, {USABLE_FILMS},
first_usable AS (
    SELECT * FROM matches JOIN usable_films USING (detail_url)
    QUALIFY row_number() OVER (PARTITION BY movie_name ORDER BY attempt_no) = 1
)
SELECT request_id, exact_matches, attempt_no, detail_url, release_year
FROM requests
JOIN (SELECT movie_name, CAST(count(*) AS INTEGER) AS exact_matches FROM matches GROUP BY ALL)
    USING (movie_name)
LEFT JOIN first_usable USING (movie_name)
WHERE attempt_no IS DISTINCT FROM 1
"""

MATCHES_AS_OF_REQUEST = f"""
WITH {MATCHES}, {_CAPTURE_BEST_MATCHES},
seen AS (
    SELECT r.*, c.captured_at, c.capture_id
    FROM requests r
    ASOF LEFT JOIN (
        SELECT search_url, captured_at, max(capture_id) AS capture_id FROM captures GROUP BY ALL
    ) c ON c.search_url = r.search_url AND r.requested_at >= c.captured_at
),
won AS (
    SELECT request_id, requested_at, capture_id, detail_url, release_year
    FROM seen LEFT JOIN capture_winners USING (search_url, captured_at, capture_id, title_key)
)
SELECT request_id, capture_id, w.detail_url, release_year, detail_id
FROM won w
ASOF LEFT JOIN (
    SELECT detail_url, captured_at, max(detail_id) AS detail_id FROM film_details GROUP BY ALL
) d ON d.detail_url = w.detail_url AND w.requested_at >= d.captured_at
"""

BEST_MATCH_CHANGES = f"""
WITH {MATCHES}, {_CAPTURE_BEST_MATCHES}
SELECT movie_name, captured_at, capture_id, lag(detail_url) OVER by_time AS old_url, detail_url AS new_url
FROM names JOIN captures USING (search_url)
LEFT JOIN capture_winners USING (search_url, captured_at, capture_id, title_key)
WINDOW by_time AS (PARTITION BY movie_name ORDER BY captured_at, capture_id)
QUALIFY row_number() OVER by_time > 1 AND old_url IS DISTINCT FROM new_url
"""
