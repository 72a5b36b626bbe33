-- Distinct report rows no reading points to, with their list length.
SELECT id, location, date, CAST(len(concentrations) AS INTEGER) AS listed
FROM (SELECT DISTINCT * FROM pollen_reports) p
WHERE NOT EXISTS (SELECT 1 FROM pollen_readings r WHERE r.pollen = p.id)
