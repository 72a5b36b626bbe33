-- Stored reading values contradicted by the latest fetched value of the same id.
WITH good AS (
  SELECT fetched_at, body FROM api_pages
  WHERE json_valid(body) AND json_type(body, '$.results') = 'ARRAY' AND endpoint = 'concentrations'
), recs AS (SELECT fetched_at, unnest(json_extract(body, '$.results[*]')) AS rec FROM good),
inc AS (
  SELECT fetched_at,
    CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.id')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.id')) AS BIGINT) END AS id,
    CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.value')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.value')) AS BIGINT) END AS value
  FROM recs
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, value DESC NULLS LAST) rn FROM inc) WHERE rn = 1
), stored AS (SELECT DISTINCT id, value AS stored_value FROM pollen_readings)
SELECT l.id, s.stored_value, l.value AS new_value, l.fetched_at
FROM latest l JOIN stored s ON l.id = s.id
WHERE s.stored_value IS DISTINCT FROM l.value
