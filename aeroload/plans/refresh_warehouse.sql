-- Rows per warehouse table after a refresh into an empty warehouse.
WITH /*warehouse*/ x AS (SELECT 1)
SELECT 'allergen_types' AS table_name, COUNT(*) AS row_count FROM allergen_types
UNION ALL SELECT 'allergens', COUNT(*) FROM allergens
UNION ALL SELECT 'allergen_thresholds', COUNT(*) FROM allergen_thresholds
UNION ALL SELECT 'locations', COUNT(*) FROM locations
UNION ALL SELECT 'measurements', COUNT(*) FROM measurements
