-- Stored report rows and report records of valid landed pages, duplicates kept.
WITH good AS (
  SELECT endpoint, fetched_at, body FROM api_pages
  WHERE json_valid(body) AND json_type(body, '$.results') = 'ARRAY' AND endpoint = 'pollens'
), recs AS (SELECT unnest(json_extract(body, '$.results[*]')) AS rec FROM good)
SELECT id, location, date, concentrations, 'table' AS source FROM pollen_reports
UNION ALL
SELECT CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.id')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.id')) AS BIGINT) END,
       CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.location')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.location')) AS BIGINT) END,
       json_extract_string(rec, '$.date'),
       list_transform(json_extract(rec, '$.concentrations[*]'), lambda x: CASE WHEN regexp_full_match(trim(json_extract_string(x, '$')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(x, '$')) AS BIGINT) END),
       'pages'
FROM recs
