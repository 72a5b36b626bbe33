-- The latest fetch of every requested URL.
SELECT endpoint, request_url, page_no, fetched_at, next, body FROM (
  SELECT *, row_number() OVER (PARTITION BY request_url ORDER BY fetched_at DESC) AS rn FROM api_pages
) WHERE rn = 1
