-- The five warehouse tables as a refresh into an empty warehouse loads them.
-- Transliteration: digraphs first, then the one-to-one letters.
-- Title case: words split at single spaces, first letter upper, rest lower.
tl_types AS (
  SELECT id, translate(replace(replace(replace(replace(replace(replace(name,
           'Љ','Lj'),'Њ','Nj'),'Џ','Dž'),'љ','lj'),'њ','nj'),'џ','dž'),
           'АБВГДЂЕЖЗИЈКЛМНОПРСТЋУФХЦЧШабвгдђежзијклмнопрстћуфхцчш',
           'ABVGDĐEŽZIJKLMNOPRSTĆUFHCČŠabvgdđežzijklmnoprstćufhcčš') AS latin
  FROM pollen_types
),
allergen_types AS (
  SELECT DISTINCT CAST(id AS INTEGER) AS id,
         array_to_string([upper(w[1]) || lower(w[2:]) for w in string_split(latin, ' ')], ' ') AS localized_name,
         CAST(NULL AS VARCHAR) AS name
  FROM tl_types
  WHERE (id IS NULL OR id BETWEEN -2147483648 AND 2147483647)
),
tl_taxa AS (
  SELECT *, translate(replace(replace(replace(replace(replace(replace(localized_name,
           'Љ','Lj'),'Њ','Nj'),'Џ','Dž'),'љ','lj'),'њ','nj'),'џ','dž'),
           'АБВГДЂЕЖЗИЈКЛМНОПРСТЋУФХЦЧШабвгдђежзијклмнопрстћуфхцчш',
           'ABVGDĐEŽZIJKLMNOPRSTĆUFHCČŠabvgdđežzijklmnoprstćufhcčš') AS latin
  FROM pollen_taxa
),
allergens_all AS (
  SELECT id,
         array_to_string([upper(w[1]) || lower(w[2:]) for w in string_split(name, ' ')], ' ') AS name,
         array_to_string([upper(w[1]) || lower(w[2:]) for w in string_split(latin, ' ')], ' ') AS localized_name
  FROM tl_taxa
),
allergens AS (
  SELECT DISTINCT CAST(id AS INTEGER) AS id,
         array_to_string([upper(w[1]) || lower(w[2:]) for w in string_split(name, ' ')], ' ') AS name,
         array_to_string([upper(w[1]) || lower(w[2:]) for w in string_split(latin, ' ')], ' ') AS localized_name,
         CAST(type AS INTEGER) AS type_id, CAST(allergenicity AS INTEGER) AS allergenicity
  FROM tl_taxa
  WHERE (id IS NULL OR id BETWEEN -2147483648 AND 2147483647)
    AND (type IS NULL OR type BETWEEN -2147483648 AND 2147483647)
    AND (allergenicity IS NULL OR allergenicity BETWEEN -2147483648 AND 2147483647)
),
allergen_thresholds AS (
  SELECT DISTINCT CAST(allergen_id AS INTEGER) AS allergen_id, CAST(moderate_threshold AS INTEGER) AS moderate_threshold,
         CAST(high_threshold AS INTEGER) AS high_threshold, CAST(very_high_threshold AS INTEGER) AS very_high_threshold
  FROM pollen_limits
  WHERE (allergen_id IS NULL OR allergen_id BETWEEN -2147483648 AND 2147483647)
    AND (moderate_threshold IS NULL OR moderate_threshold BETWEEN -2147483648 AND 2147483647)
    AND (high_threshold IS NULL OR high_threshold BETWEEN -2147483648 AND 2147483647)
    AND (very_high_threshold IS NULL OR very_high_threshold BETWEEN -2147483648 AND 2147483647)
),
tl_stations AS (
  SELECT id, description, longitude AS longitude_text, latitude AS latitude_text,
         array_to_string([upper(w[1]) || lower(w[2:]) for w in string_split(
           translate(replace(replace(replace(replace(replace(replace(name,
             'Љ','Lj'),'Њ','Nj'),'Џ','Dž'),'љ','lj'),'њ','nj'),'џ','dž'),
             'АБВГДЂЕЖЗИЈКЛМНОПРСТЋУФХЦЧШабвгдђежзијклмнопрстћуфхцчш',
             'ABVGDĐEŽZIJKLMNOPRSTĆUFHCČŠabvgdđežzijklmnoprstćufhcčš'), ' ')], ' ') AS name,
         CASE WHEN regexp_matches(trim(longitude), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
              THEN TRY_CAST(round(CAST(regexp_extract(trim(longitude), '^([+-]?[0-9]*(\.[0-9]{0,7})?)', 1) AS DECIMAL(38,7)), 6) AS DECIMAL(9,6)) END AS longitude,
         CASE WHEN regexp_matches(trim(latitude), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
              THEN TRY_CAST(round(CAST(regexp_extract(trim(latitude), '^([+-]?[0-9]*(\.[0-9]{0,7})?)', 1) AS DECIMAL(38,7)), 6) AS DECIMAL(9,6)) END AS latitude
  FROM stations
),
locations AS (
  SELECT DISTINCT CAST(id AS INTEGER) AS id, name, longitude, latitude, description
  FROM tl_stations
  WHERE (id IS NULL OR id BETWEEN -2147483648 AND 2147483647)
    AND (name IS NULL OR length(name) <= 50) AND (description IS NULL OR length(description) <= 100)
),
distinct_readings AS (SELECT DISTINCT * FROM pollen_readings),
distinct_reports AS (SELECT DISTINCT * FROM pollen_reports),
staged AS (
  SELECT r.id, p.location, p.date, r.allergen, r.value
  FROM distinct_readings r JOIN distinct_reports p ON r.pollen = p.id
),
measurements AS (
  SELECT DISTINCT id,
         CASE WHEN regexp_matches(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$')
              THEN TRY_CAST(regexp_extract(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' ||
                            lpad(regexp_extract(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' ||
                            lpad(regexp_extract(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE) END AS date,
         CAST(value AS INTEGER) AS concentration, CAST(location AS INTEGER) AS location_id,
         CAST(allergen AS INTEGER) AS allergen_id
  FROM staged
  WHERE (value IS NULL OR value BETWEEN -2147483648 AND 2147483647)
    AND (location IS NULL OR location BETWEEN -2147483648 AND 2147483647)
    AND (allergen IS NULL OR allergen BETWEEN -2147483648 AND 2147483647)
),
banded AS (
  SELECT m.*, l.name AS location_name, l.longitude, l.latitude, a.name AS allergen_name,
         CASE WHEN m.concentration IS NULL THEN 4
              WHEN m.concentration < COALESCE(t.moderate_threshold, 11) THEN 1
              WHEN m.concentration < COALESCE(t.high_threshold, 70) THEN 2
              WHEN m.concentration < COALESCE(t.very_high_threshold, 250) THEN 3
              ELSE 4 END AS load_int
  FROM measurements m
  JOIN locations l ON m.location_id = l.id
  JOIN allergens a ON m.allergen_id = a.id
  LEFT JOIN allergen_thresholds t ON m.allergen_id = t.allergen_id
  WHERE m.date IS NOT NULL
),
page_good AS (
  SELECT endpoint, fetched_at, body FROM api_pages
  WHERE json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
),
page_recs AS (SELECT endpoint, fetched_at, unnest(json_extract(body, '$.results[*]')) AS rec FROM page_good),
page_fields AS (
  SELECT endpoint, fetched_at, rec,
    CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.id')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.id')) AS BIGINT) END AS id,
    CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.location')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.location')) AS BIGINT) END AS location,
    json_extract_string(rec, '$.date') AS date,
    list_transform(json_extract(rec, '$.concentrations[*]'), lambda x: CASE WHEN regexp_full_match(trim(json_extract_string(x, '$')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(x, '$')) AS BIGINT) END) AS concentrations,
    CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.pollen')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.pollen')) AS BIGINT) END AS pollen,
    CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.allergen')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.allergen')) AS BIGINT) END AS allergen,
    CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.value')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(rec, '$.value')) AS BIGINT) END AS value
  FROM page_recs
),
page_reports AS (SELECT DISTINCT id, location, date, concentrations FROM page_fields WHERE endpoint = 'pollens'),
page_readings AS (SELECT id, pollen, allergen, value, fetched_at FROM page_fields WHERE endpoint = 'concentrations'),
page_rows AS (
  SELECT r.id, r.fetched_at,
         CASE WHEN regexp_matches(trim(p.date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$')
              THEN TRY_CAST(regexp_extract(trim(p.date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' ||
                            lpad(regexp_extract(trim(p.date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' ||
                            lpad(regexp_extract(trim(p.date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE) END AS date,
         CAST(r.value AS INTEGER) AS concentration, CAST(p.location AS INTEGER) AS location_id,
         CAST(r.allergen AS INTEGER) AS allergen_id
  FROM (SELECT DISTINCT * FROM page_readings) r JOIN page_reports p ON r.pollen = p.id
  WHERE (r.value IS NULL OR r.value BETWEEN -2147483648 AND 2147483647)
    AND (p.location IS NULL OR p.location BETWEEN -2147483648 AND 2147483647)
    AND (r.allergen IS NULL OR r.allergen BETWEEN -2147483648 AND 2147483647)
),
