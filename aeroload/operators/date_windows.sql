-- 14-day windows covering exactly the span of parsed report dates.
WITH b AS (SELECT MIN(CASE WHEN regexp_matches(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' || lpad(regexp_extract(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE) END) AS s, MAX(CASE WHEN regexp_matches(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' || lpad(regexp_extract(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE) END) AS e FROM pollen_reports),
     w AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 14 DAY)) AS DATE) AS window_start, e FROM b WHERE s <= e)
SELECT window_start, LEAST(CAST(window_start + 13 AS DATE), e) AS window_end FROM w
