-- The thresholds table after replacing it with the seed rows.
WITH /*warehouse*/ x AS (SELECT 1) SELECT * FROM allergen_thresholds
