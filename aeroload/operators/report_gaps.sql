-- Runs of days without reports strictly between each station's first and last day.
WITH d AS (SELECT DISTINCT location, CASE WHEN regexp_matches(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' || lpad(regexp_extract(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE) END AS date FROM pollen_reports),
     d2 AS (SELECT * FROM d WHERE location IS NOT NULL AND date IS NOT NULL),
     l AS (SELECT location, date, lag(date) OVER (PARTITION BY location ORDER BY date) AS prev FROM d2)
SELECT location, CAST(prev + 1 AS DATE) AS gap_start, CAST(date - 1 AS DATE) AS gap_end,
       CAST(date - prev - 1 AS INTEGER) AS days
FROM l WHERE date - prev > 1
