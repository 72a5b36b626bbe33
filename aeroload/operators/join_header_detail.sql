-- Every reading paired with every report row of its pollen id.
SELECT r.id, r.pollen, r.allergen, r.value, p.location, p.date, p.concentrations
FROM pollen_readings r JOIN pollen_reports p ON r.pollen = p.id
