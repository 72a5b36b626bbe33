WITH /*warehouse*/
days AS (
  SELECT location_id, allergen_id, date, year(date) AS y, max(concentration) AS v FROM measurements
  WHERE date IS NOT NULL AND location_id IS NOT NULL AND allergen_id IS NOT NULL AND concentration >= 0
  GROUP BY ALL
),
sums AS (
  SELECT d.*, (SELECT sum(v) FROM days x WHERE x.location_id = d.location_id AND x.allergen_id = d.allergen_id
               AND x.y = d.y AND x.date <= d.date) AS so_far,
         (SELECT sum(v) FROM days x WHERE x.location_id = d.location_id AND x.allergen_id = d.allergen_id
          AND x.y = d.y) AS total
  FROM days d
)
SELECT location_id, allergen_id, CAST(y AS INTEGER) AS year,
       min(date) FILTER (so_far * 1000 >= total * 25) AS season_start,
       min(date) FILTER (so_far * 1000 >= total * 975) AS season_end,
       arg_max(date, (v, -epoch(date))) AS peak_date, max(v) AS peak, CAST(max(total) AS BIGINT) AS total,
       CAST(count(*) AS INTEGER) AS days
FROM sums WHERE total > 0 GROUP BY location_id, allergen_id, y
