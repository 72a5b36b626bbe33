-- Repeated or NULL primary keys in each loaded warehouse table.
WITH /*warehouse*/
k AS (
  SELECT 'allergen_types' AS table_name, CAST(id AS BIGINT) AS key_value FROM allergen_types
  UNION ALL SELECT 'allergens', id FROM allergens
  UNION ALL SELECT 'allergen_thresholds', allergen_id FROM allergen_thresholds
  UNION ALL SELECT 'locations', id FROM locations
  UNION ALL SELECT 'measurements', id FROM measurements
)
SELECT table_name, key_value, COUNT(*) AS rows FROM k GROUP BY table_name, key_value
HAVING key_value IS NULL OR COUNT(*) >= 2
