-- Worst band per day and station name where the merge of the landed run changes it.
WITH /*warehouse*/
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, concentration DESC NULLS LAST,
           date DESC NULLS LAST, location_id DESC NULLS LAST, allergen_id DESC NULLS LAST) AS rn
    FROM page_rows WHERE id IS NOT NULL) WHERE rn = 1
),
upd AS (
  SELECT m.id,
         CASE WHEN w.id IS NOT NULL THEN w.date ELSE m.date END AS date,
         CASE WHEN w.id IS NOT NULL THEN w.concentration ELSE m.concentration END AS concentration,
         CASE WHEN w.id IS NOT NULL THEN w.location_id ELSE m.location_id END AS location_id,
         CASE WHEN w.id IS NOT NULL THEN w.allergen_id ELSE m.allergen_id END AS allergen_id
  FROM measurements m LEFT JOIN win w ON m.id = w.id
),
merged AS (
  SELECT DISTINCT * FROM (
    SELECT * FROM upd
    UNION ALL
    SELECT id, date, concentration, location_id, allergen_id FROM win w
    WHERE NOT EXISTS (SELECT 1 FROM measurements m WHERE m.id = w.id)
  )
),
older AS (SELECT date, location_name, max(load_int) AS max_load FROM banded GROUP BY ALL),
newer AS (
  SELECT m.date, l.name AS location_name,
         max(CASE WHEN m.concentration IS NULL THEN 4
              WHEN m.concentration < COALESCE(t.moderate_threshold, 11) THEN 1
              WHEN m.concentration < COALESCE(t.high_threshold, 70) THEN 2
              WHEN m.concentration < COALESCE(t.very_high_threshold, 250) THEN 3
              ELSE 4 END) AS max_load
  FROM merged m JOIN locations l ON m.location_id = l.id JOIN allergens a ON m.allergen_id = a.id
  LEFT JOIN allergen_thresholds t ON m.allergen_id = t.allergen_id
  WHERE m.date IS NOT NULL GROUP BY m.date, l.name
)
SELECT COALESCE(o.date, n.date) AS date, COALESCE(o.location_name, n.location_name) AS location_name,
       o.max_load AS old_max_load, n.max_load AS new_max_load
FROM older o FULL JOIN newer n ON o.date = n.date AND o.location_name IS NOT DISTINCT FROM n.location_name
WHERE o.max_load IS DISTINCT FROM n.max_load
