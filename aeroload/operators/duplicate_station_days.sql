-- Station-days held by two or more distinct report ids.
WITH d AS (SELECT DISTINCT CASE WHEN regexp_matches(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' || lpad(regexp_extract(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE) END AS date, location, id FROM pollen_reports)
SELECT date, location, list_sort(list(id)) AS report_ids FROM d
WHERE date IS NOT NULL AND location IS NOT NULL AND id IS NOT NULL
GROUP BY date, location HAVING COUNT(*) >= 2
