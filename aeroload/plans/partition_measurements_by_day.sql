-- The day-partitioned measurements table read back.
WITH /*warehouse*/ x AS (SELECT 1) SELECT * FROM measurements
