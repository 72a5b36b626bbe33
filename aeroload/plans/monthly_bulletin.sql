WITH /*warehouse*/
rows_of AS (
  SELECT date_trunc('month', m.date)::DATE AS month, m.concentration,
         (SELECT min(a.type_id) FROM allergens a WHERE a.id = m.allergen_id) AS type_id
  FROM measurements m WHERE m.date IS NOT NULL AND m.concentration >= 0
),
keys AS (SELECT DISTINCT month, type_id FROM rows_of)
SELECT k.month, k.type_id, (SELECT min(t.localized_name) FROM allergen_types t WHERE t.id = k.type_id) AS group_name,
       (SELECT count(*) FROM rows_of r WHERE r.month = k.month AND r.type_id IS NOT DISTINCT FROM k.type_id) AS measurements,
       (SELECT avg(r.concentration) FROM rows_of r WHERE r.month = k.month AND r.type_id IS NOT DISTINCT FROM k.type_id)
         AS mean_concentration,
       (SELECT avg(r.concentration) FROM rows_of r WHERE r.month < k.month AND month(r.month) = month(k.month)
        AND r.type_id IS NOT DISTINCT FROM k.type_id) AS normal
FROM keys k
