-- Map rows of the default day with the worst band per exact station name.
WITH /*warehouse*/
day_rows AS (SELECT * FROM banded WHERE date = DATE '2024-09-04')
SELECT longitude, latitude, concentration AS "Concentration", allergen_name AS name, location_name,
       MAX(load_int) OVER (PARTITION BY location_name) AS max_load
FROM day_rows
