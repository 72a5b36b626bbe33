-- Loaded station names held by two or more station ids.
WITH /*warehouse*/
p AS (SELECT DISTINCT name, id FROM locations WHERE name IS NOT NULL AND id IS NOT NULL)
SELECT name, list_sort(list(id)) AS ids, CAST(COUNT(*) AS INTEGER) AS stations FROM p GROUP BY name HAVING COUNT(*) >= 2
