-- Every stored measurement with its band.
WITH /*warehouse*/
x AS (SELECT 1)
SELECT m.id, m.date, m.location_id, m.allergen_id, m.concentration,
       CASE WHEN m.concentration IS NULL THEN 4
            WHEN m.concentration < COALESCE(t.moderate_threshold, 11) THEN 1
            WHEN m.concentration < COALESCE(t.high_threshold, 70) THEN 2
            WHEN m.concentration < COALESCE(t.very_high_threshold, 250) THEN 3
            ELSE 4 END AS load_int,
       CASE WHEN m.concentration IS NULL THEN 'Very high'
            WHEN m.concentration < COALESCE(t.moderate_threshold, 11) THEN 'Low'
            WHEN m.concentration < COALESCE(t.high_threshold, 70) THEN 'Moderate'
            WHEN m.concentration < COALESCE(t.very_high_threshold, 250) THEN 'High'
            ELSE 'Very high' END AS pollen_load
FROM measurements m LEFT JOIN allergen_thresholds t ON m.allergen_id = t.allergen_id
