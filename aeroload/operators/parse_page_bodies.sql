-- Typed records of every landed page holding a results array.
WITH good AS (
  SELECT endpoint, fetched_at, body FROM api_pages
  WHERE json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
), recs AS (SELECT endpoint, fetched_at, unnest(json_extract(body, '$.results[*]')) AS rec FROM good),
f AS (
  SELECT endpoint, fetched_at, rec,
    CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.id')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.id')) AS BIGINT) END AS id,
    CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.location')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.location')) AS BIGINT) END AS location,
    CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.pollen')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.pollen')) AS BIGINT) END AS pollen,
    CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.allergen')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.allergen')) AS BIGINT) END AS allergen,
    CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.value')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.value')) AS BIGINT) END AS value
  FROM recs
)
SELECT endpoint, fetched_at, id,
       CASE WHEN endpoint = 'pollens' THEN location END AS location,
       CASE WHEN endpoint = 'pollens' THEN json_extract_string(rec, '$.date') END AS date,
       CASE WHEN endpoint = 'pollens' THEN list_transform(json_extract(rec, '$.concentrations[*]'), lambda x: CASE WHEN regexp_full_match(trim(json_extract_string(x, '$')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(x, '$')) AS BIGINT) END) END AS concentrations,
       CASE WHEN endpoint = 'concentrations' THEN pollen END AS pollen,
       CASE WHEN endpoint = 'concentrations' THEN allergen END AS allergen,
       CASE WHEN endpoint = 'concentrations' THEN value END AS value
FROM f
