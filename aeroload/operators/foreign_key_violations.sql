-- Child values with no parent row, per foreign key.
WITH /*warehouse*/
c AS (
  SELECT 'allergens.type_id' AS fk, CAST(type_id AS BIGINT) AS key_value FROM allergens
    WHERE type_id IS NOT NULL AND type_id NOT IN (SELECT id FROM allergen_types WHERE id IS NOT NULL)
  UNION ALL SELECT 'allergen_thresholds.allergen_id', allergen_id FROM allergen_thresholds
    WHERE allergen_id IS NOT NULL AND allergen_id NOT IN (SELECT id FROM allergens WHERE id IS NOT NULL)
  UNION ALL SELECT 'measurements.location_id', location_id FROM measurements
    WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM locations WHERE id IS NOT NULL)
  UNION ALL SELECT 'measurements.allergen_id', allergen_id FROM measurements
    WHERE allergen_id IS NOT NULL AND allergen_id NOT IN (SELECT id FROM allergens WHERE id IS NOT NULL)
)
SELECT fk, key_value, COUNT(*) AS rows FROM c GROUP BY fk, key_value
