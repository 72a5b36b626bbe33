-- URLs whose latest fetch failed, and next links that were never fetched.
WITH latest AS (
  SELECT *, COALESCE(json_valid(body) AND json_type(body, '$.results') = 'ARRAY', false) AS ok FROM (
    SELECT *, row_number() OVER (PARTITION BY request_url ORDER BY fetched_at DESC) AS rn,
           count(*) OVER (PARTITION BY request_url) AS fetches FROM api_pages)
  WHERE rn = 1
)
SELECT request_url, endpoint, 'failed' AS reason, fetches FROM latest WHERE NOT ok
UNION ALL
SELECT next, min(endpoint), 'unvisited', 0 FROM latest
WHERE next IS NOT NULL AND next NOT IN (SELECT request_url FROM latest) GROUP BY next
