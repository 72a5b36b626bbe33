-- Allergen groups as loaded into an empty table.
WITH /*warehouse*/ x AS (SELECT 1) SELECT * FROM allergen_types
