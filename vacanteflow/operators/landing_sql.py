"""Reference SQL (DuckDB dialect) for the landing checks over view ``feed_pages``.

A landing is usable when its body is valid JSON, an object, and its
``resultados`` key is absent or an array.
"""

_USABLE = """coalesce(json_valid(body) AND json_type(body) = 'OBJECT'
         AND (json_type(body, '$.resultados') IS NULL OR json_type(body, '$.resultados') = 'ARRAY'), false)"""

PAGES_LANDED_MORE_THAN_ONCE = """
SELECT run_id, page, count(*) AS landings,
       count(DISTINCT to_json({'r': run_id, 'p': page, 'b': body, 'a': attempts, 'e': error,
                               'f': epoch_us(fetched_at)})) AS distinct_rows,
       count(DISTINCT body) AS distinct_bodies,
       count(*) FILTER (WHERE body IS NULL) AS failed_landings
FROM feed_pages GROUP BY run_id, page HAVING count(*) > 1
"""

PAGE_LANDING_STATUS = f"""
WITH facts AS (
  SELECT run_id, page, attempts, fetched_at, body, {_USABLE} AS usable FROM feed_pages
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, page
                               ORDER BY usable DESC, fetched_at DESC, body DESC NULLS LAST) AS rn
  FROM facts
)
SELECT run_id, page, count(*) AS landings, CAST(sum(attempts) AS BIGINT) AS attempts,
       bool_or(usable) AS usable,
       max(CASE WHEN rn = 1 AND usable THEN coalesce(json_array_length(body, '$.resultados'), 0) END)
         AS records,
       max(fetched_at) AS last_fetched_at
FROM ranked GROUP BY run_id, page
"""

PENDING_PAGES_OF_LATEST_RUN = f"""
WITH run AS (SELECT max(run_id) AS r, max(page) AS m FROM feed_pages),
     done AS (SELECT DISTINCT page FROM feed_pages, run WHERE run_id = r AND {_USABLE})
SELECT r AS run_id, CAST(p.page AS INTEGER) AS page
FROM run, (SELECT unnest(range(1, (SELECT m FROM run) + 1)) AS page) p
WHERE p.page NOT IN (SELECT page FROM done)
"""
