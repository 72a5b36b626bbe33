-- Rows that only one of the tables before and after the merge of the landed run holds.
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
gone AS (SELECT * FROM measurements EXCEPT SELECT * FROM merged),
came AS (SELECT * FROM merged EXCEPT SELECT * FROM measurements)
SELECT CASE WHEN id IN (SELECT id FROM merged) THEN 'before' ELSE 'removed' END AS change, * FROM gone
UNION ALL
SELECT CASE WHEN id IN (SELECT id FROM measurements) THEN 'after' ELSE 'inserted' END AS change, * FROM came
