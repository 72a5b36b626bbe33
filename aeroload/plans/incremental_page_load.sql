-- Measurements of the landed run whose id the refreshed warehouse does not hold.
WITH /*warehouse*/ x AS (SELECT 1)
SELECT DISTINCT id, date, concentration, location_id, allergen_id FROM page_rows p
WHERE NOT EXISTS (SELECT 1 FROM measurements m WHERE m.id = p.id)
