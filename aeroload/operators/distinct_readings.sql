-- Readings without whole-row repeats.
SELECT DISTINCT * FROM pollen_readings
