-- First twenty transformed station rows by every column, NULL first.
WITH /*warehouse*/
t AS (
  SELECT CAST(id AS INTEGER) AS id, name, longitude, latitude, description FROM tl_stations
)
SELECT * FROM t ORDER BY id NULLS FIRST, name NULLS FIRST, longitude NULLS FIRST, latitude NULLS FIRST,
  description NULLS FIRST LIMIT 20
