WITH /*warehouse*/
usual AS (
  SELECT allergen_id, quantile_disc(concentration, 0.99) AS usual FROM measurements WHERE concentration >= 0 GROUP BY 1
)
SELECT m.id, m.date, m.location_id, m.allergen_id, m.concentration, u.usual,
       CASE WHEN m.concentration < 0 THEN 'negative' ELSE 'spike' END AS reason
FROM measurements m LEFT JOIN usual u ON m.allergen_id IS NOT DISTINCT FROM u.allergen_id
WHERE m.concentration < 0 OR m.concentration > 20 * greatest(u.usual, 1)
