-- Follow next links from every first page through the latest fetch of each URL.
WITH RECURSIVE
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_url ORDER BY fetched_at DESC) AS rn FROM api_pages)
  WHERE rn = 1
),
info AS (
  SELECT request_url AS url, endpoint, next,
         COALESCE(json_valid(body) AND json_type(body, '$.results') = 'ARRAY', false) AS ok,
         CASE WHEN json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
              THEN json_array_length(body, '$.results') ELSE 0 END AS n
  FROM latest
),
starts AS (SELECT DISTINCT request_url AS start_url FROM api_pages WHERE page_no = 1),
walk(start_url, url, path, step) AS (
  SELECT start_url, start_url, [start_url], 1 FROM starts
  UNION ALL
  SELECT w.start_url, i.next, list_append(w.path, i.next), w.step + 1
  FROM walk w JOIN info i ON i.url = w.url
  WHERE i.next IS NOT NULL AND NOT list_contains(w.path, i.next) AND i.next IN (SELECT url FROM info)
),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY start_url ORDER BY step DESC) AS rk FROM walk) WHERE rk = 1
),
ends AS (
  SELECT l.start_url,
         CASE WHEN i.next IS NULL THEN 'null_next'
              WHEN list_contains(l.path, i.next) THEN 'cycle'
              ELSE 'not_landed' END AS end_kind
  FROM last l JOIN info i ON i.url = l.url
),
totals AS (
  SELECT w.start_url, COUNT(DISTINCT w.url) AS pages, SUM(i.n) AS records, bool_and(i.ok) AS all_ok
  FROM walk w JOIN info i ON i.url = w.url GROUP BY w.start_url
)
SELECT s.start_url, e0.endpoint, CAST(t.pages AS BIGINT) AS pages, CAST(t.records AS BIGINT) AS records,
       (e.end_kind = 'null_next' AND t.all_ok) AS complete, (e.end_kind = 'cycle') AS cycle
FROM starts s
JOIN totals t ON t.start_url = s.start_url
JOIN ends e ON e.start_url = s.start_url
JOIN info e0 ON e0.url = s.start_url
