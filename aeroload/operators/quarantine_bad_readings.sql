-- Raw readings breaking keys or types, one row per reading and reason.
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY id, pollen, allergen, value) AS copy_no FROM pollen_readings
), v AS (
  SELECT id, COUNT(*) AS variants FROM (SELECT DISTINCT * FROM pollen_readings) GROUP BY id
)
SELECT id, pollen, allergen, value, 'repeated_row' AS reason FROM n WHERE copy_no >= 2
UNION ALL
SELECT n.id, pollen, allergen, value, 'id_conflict' FROM n JOIN v ON n.id = v.id WHERE v.variants >= 2
UNION ALL
SELECT id, pollen, allergen, value, 'id_too_large' FROM n WHERE id NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT id, pollen, allergen, value, 'orphan_report' FROM n
WHERE pollen IS NOT NULL AND pollen NOT IN (SELECT id FROM pollen_reports WHERE id IS NOT NULL)
UNION ALL
SELECT id, pollen, allergen, value, 'unknown_allergen' FROM n
WHERE allergen IS NOT NULL AND allergen NOT IN (SELECT id FROM pollen_taxa WHERE id IS NOT NULL)
