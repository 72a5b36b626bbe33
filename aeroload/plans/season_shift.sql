-- Median slope over all pairs of years of the day on which a season starts, peaks and ends.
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
),
seasons AS (
  SELECT location_id, allergen_id, CAST(y AS INTEGER) AS year,
         min(date) FILTER (so_far * 1000 >= total * 25) AS season_start,
         min(date) FILTER (so_far * 1000 >= total * 975) AS season_end,
         arg_max(date, (v, -epoch(date))) AS peak_date, max(v) AS peak, CAST(max(total) AS BIGINT) AS total,
         CAST(count(*) AS INTEGER) AS days
  FROM sums WHERE total > 0 GROUP BY location_id, allergen_id, y
),
days_of_year AS (
  SELECT location_id, allergen_id, year, season_start - make_date(year, 1, 1) AS s, peak_date - make_date(year, 1, 1) AS p,
         season_end - make_date(year, 1, 1) AS e FROM seasons
)
SELECT a.location_id, a.allergen_id, CAST(count(DISTINCT a.year) + 1 AS INTEGER) AS seasons, min(a.year) AS first_year,
       max(b.year) AS last_year, median((b.s - a.s) / (b.year - a.year)) AS start_shift,
       median((b.p - a.p) / (b.year - a.year)) AS peak_shift, median((b.e - a.e) / (b.year - a.year)) AS end_shift
FROM days_of_year a JOIN days_of_year b ON a.location_id = b.location_id AND a.allergen_id = b.allergen_id AND a.year < b.year
GROUP BY a.location_id, a.allergen_id
