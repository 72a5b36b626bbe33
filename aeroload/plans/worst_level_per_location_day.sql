-- Worst band and row count per dated day and exact station name.
WITH /*warehouse*/
x AS (SELECT 1)
SELECT date, location_name, MAX(load_int) AS max_load, COUNT(*) AS measurements
FROM banded GROUP BY date, location_name
