-- Landed report records read back: exactly the input rows.
SELECT id, location, date, concentrations FROM pollen_reports
