-- The configured generic load of stations into an empty table.
WITH /*warehouse*/ x AS (SELECT 1) SELECT * FROM locations
