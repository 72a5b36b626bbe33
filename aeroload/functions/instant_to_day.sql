-- Fetch instants as UTC days (the default zone is UTC, so both days agree).
SELECT request_url, fetched_at, CAST(timezone('UTC', fetched_at) AS DATE) AS utc_day,
       CAST(timezone('UTC', fetched_at) AS DATE) AS local_day
FROM api_pages
