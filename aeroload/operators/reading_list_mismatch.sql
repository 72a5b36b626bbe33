-- Reading ids on only one side of a report's list and the readings pointing to it.
WITH listed AS (
  SELECT DISTINCT id AS report_id, unnest(concentrations) AS reading_id FROM pollen_reports WHERE id IS NOT NULL
), listed2 AS (SELECT * FROM listed WHERE reading_id IS NOT NULL),
found AS (
  SELECT DISTINCT r.pollen AS report_id, r.id AS reading_id FROM pollen_readings r
  WHERE r.pollen IN (SELECT id FROM pollen_reports WHERE id IS NOT NULL) AND r.id IS NOT NULL
)
SELECT report_id, reading_id, 'listed_not_found' AS kind FROM (SELECT * FROM listed2 EXCEPT SELECT * FROM found)
UNION ALL
SELECT report_id, reading_id, 'found_not_listed' FROM (SELECT * FROM found EXCEPT SELECT * FROM listed2)
