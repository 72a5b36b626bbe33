-- Reconciliation counts of the join of distinct readings to distinct reports.
WITH rd AS (SELECT DISTINCT * FROM pollen_readings),
     rp AS (SELECT DISTINCT * FROM pollen_reports),
     per AS (SELECT id, COUNT(*) n FROM rp WHERE id IS NOT NULL GROUP BY id),
     m AS (SELECT COALESCE(per.n, 0) n FROM rd LEFT JOIN per ON rd.pollen = per.id)
SELECT COUNT(*) AS readings_in, COALESCE(SUM(n), 0) AS rows_out,
       COUNT(*) FILTER (WHERE n = 0) AS orphans, COUNT(*) FILTER (WHERE n >= 2) AS fanned_out,
       (COUNT(*) FILTER (WHERE n = 0) = 0 AND COUNT(*) FILTER (WHERE n >= 2) = 0) AS passed
FROM m
