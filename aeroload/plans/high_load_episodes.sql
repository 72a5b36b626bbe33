WITH /*warehouse*/
days AS (
  SELECT m.location_id, m.allergen_id, m.date, max(m.concentration) AS peak,
         max(CASE WHEN m.concentration IS NULL THEN 4
                  WHEN m.concentration < COALESCE(t.moderate_threshold, 11) THEN 1
                  WHEN m.concentration < COALESCE(t.high_threshold, 70) THEN 2
                  WHEN m.concentration < COALESCE(t.very_high_threshold, 250) THEN 3
                  ELSE 4 END) AS level
  FROM measurements m LEFT JOIN allergen_thresholds t ON m.allergen_id = t.allergen_id
  WHERE m.date IS NOT NULL AND m.location_id IS NOT NULL AND m.allergen_id IS NOT NULL GROUP BY ALL
),
high AS (SELECT * FROM days WHERE level >= 3),
-- A run starts on a high day whose previous day is not high, and ends before the next day that is not.
starts AS (
  SELECT location_id, allergen_id, date AS first_day FROM high h
  WHERE NOT EXISTS (SELECT 1 FROM high p WHERE p.location_id = h.location_id AND p.allergen_id = h.allergen_id
                    AND p.date = h.date - 1)
),
runs AS (
  SELECT h.*, (SELECT max(first_day) FROM starts s WHERE s.location_id = h.location_id
               AND s.allergen_id = h.allergen_id AND s.first_day <= h.date) AS first_day
  FROM high h
)
SELECT location_id, allergen_id, first_day, max(date) AS last_day, CAST(count(*) AS INTEGER) AS days,
       max(level) AS max_load, max(peak) AS peak
FROM runs GROUP BY location_id, allergen_id, first_day
