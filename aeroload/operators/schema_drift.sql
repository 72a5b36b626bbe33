-- Fields of landed records that are new, missing or of another JSON type than declared.
WITH declared(endpoint, field, type) AS (
  VALUES ('pollens', 'id', 'number'), ('pollens', 'location', 'number'), ('pollens', 'date', 'string'),
         ('pollens', 'concentrations', 'array'), ('concentrations', 'id', 'number'), ('concentrations', 'pollen', 'number'),
         ('concentrations', 'allergen', 'number'), ('concentrations', 'value', 'number')
),
records AS (
  SELECT row_number() OVER () AS n, * FROM (
    SELECT endpoint, fetched_at, unnest(json_extract(body, '$.results[*]')) AS rec FROM api_pages
    WHERE json_valid(body) AND json_type(body, '$.results') = 'ARRAY')
  WHERE json_type(rec) = 'OBJECT' AND endpoint IN ('pollens', 'concentrations')
),
keys AS (SELECT DISTINCT n, endpoint, fetched_at, rec, unnest(json_keys(rec)) AS field FROM records),
typed AS (
  SELECT k.n, k.endpoint, k.fetched_at, k.field, CASE json_type(k.rec, '$."' || k.field || '"')
         WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
         WHEN 'NULL' THEN 'null' ELSE 'number' END AS found FROM keys k
),
findings AS (
  SELECT t.endpoint, t.field, CASE WHEN d.field IS NULL THEN 'new' ELSE 'retyped' END AS problem, t.found, t.fetched_at
  FROM typed t LEFT JOIN declared d ON t.endpoint = d.endpoint AND t.field = d.field
  WHERE d.field IS NULL OR t.found NOT IN ('null', d.type)
  UNION ALL
  SELECT r.endpoint, d.field, 'missing', NULL, r.fetched_at FROM records r JOIN declared d ON r.endpoint = d.endpoint
  WHERE NOT list_contains(json_keys(r.rec), d.field)
)
SELECT endpoint, field, problem, found, count(*) AS records, min(fetched_at) AS first_seen FROM findings GROUP BY ALL
