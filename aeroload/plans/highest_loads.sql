-- Daily table panel for the default day.
WITH /*warehouse*/
d AS (SELECT * FROM banded WHERE date = DATE '2024-09-04')
SELECT location_name AS "Location Name", allergen_name AS "Allergen",
       CASE load_int WHEN 1 THEN 'Low' WHEN 2 THEN 'Moderate' WHEN 3 THEN 'High' ELSE 'Very high' END AS "Pollen load",
       load_int
FROM d
