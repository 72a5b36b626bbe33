-- Measured allergens without a threshold row.
WITH /*warehouse*/
c AS (SELECT allergen_id, COUNT(*) AS measurements FROM measurements WHERE allergen_id IS NOT NULL GROUP BY allergen_id),
n AS (SELECT id, MIN(name) AS name FROM allergens WHERE id IS NOT NULL GROUP BY id)
SELECT c.allergen_id, n.name, c.measurements FROM c JOIN n ON c.allergen_id = n.id
WHERE c.allergen_id NOT IN (SELECT allergen_id FROM allergen_thresholds WHERE allergen_id IS NOT NULL)
