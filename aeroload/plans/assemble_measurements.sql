-- Staged readings with their report's station and date text.
WITH /*warehouse*/ x AS (SELECT 1) SELECT id, location, date, allergen, value FROM staged
