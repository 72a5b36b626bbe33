-- Values that do not fit the declared warehouse columns, before the loads write.
WITH /*warehouse*/
v AS (
  SELECT 'allergen_types' AS table_name, id, 'localized_name' AS column_name, 'too_long' AS problem FROM tl_types WHERE length(latin) > 50
  UNION ALL SELECT 'allergen_types', id, 'id', 'out_of_range' FROM pollen_types WHERE id NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL SELECT 'allergens', id, 'name', 'too_long' FROM allergens_all WHERE length(name) > 50
  UNION ALL SELECT 'allergens', id, 'localized_name', 'too_long' FROM allergens_all WHERE length(localized_name) > 50
  UNION ALL SELECT 'allergens', id, 'id', 'out_of_range' FROM pollen_taxa WHERE id NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL SELECT 'allergens', id, 'type_id', 'out_of_range' FROM pollen_taxa WHERE type NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL SELECT 'allergens', id, 'allergenicity', 'out_of_range' FROM pollen_taxa WHERE allergenicity NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL SELECT 'allergen_thresholds', allergen_id, 'allergen_id', 'out_of_range' FROM pollen_limits WHERE allergen_id NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL SELECT 'allergen_thresholds', allergen_id, 'moderate_threshold', 'out_of_range' FROM pollen_limits WHERE moderate_threshold NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL SELECT 'allergen_thresholds', allergen_id, 'high_threshold', 'out_of_range' FROM pollen_limits WHERE high_threshold NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL SELECT 'allergen_thresholds', allergen_id, 'very_high_threshold', 'out_of_range' FROM pollen_limits WHERE very_high_threshold NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL SELECT 'locations', id, 'name', 'too_long' FROM tl_stations WHERE length(name) > 50
  UNION ALL SELECT 'locations', id, 'description', 'too_long' FROM tl_stations WHERE length(description) > 100
  UNION ALL SELECT 'locations', id, 'id', 'out_of_range' FROM stations WHERE id NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL SELECT 'locations', id, 'longitude', 'unparseable' FROM tl_stations WHERE longitude_text IS NOT NULL AND longitude IS NULL
  UNION ALL SELECT 'locations', id, 'latitude', 'unparseable' FROM tl_stations WHERE latitude_text IS NOT NULL AND latitude IS NULL
  UNION ALL SELECT 'measurements', id, 'id', 'out_of_range' FROM staged WHERE id NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL SELECT 'measurements', id, 'concentration', 'out_of_range' FROM staged WHERE value NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL SELECT 'measurements', id, 'location_id', 'out_of_range' FROM staged WHERE location NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL SELECT 'measurements', id, 'allergen_id', 'out_of_range' FROM staged WHERE allergen NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL SELECT 'measurements', id, 'date', 'unparseable' FROM staged WHERE date IS NOT NULL AND (CASE WHEN regexp_matches(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' || lpad(regexp_extract(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE) END) IS NULL
)
SELECT DISTINCT table_name, CAST(id AS BIGINT) AS id, column_name, problem FROM v
