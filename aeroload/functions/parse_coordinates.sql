-- Coordinate text rounded half away from zero to six decimals; anything else NULL.
SELECT id, longitude AS longitude_text, latitude AS latitude_text,
       CASE WHEN regexp_matches(trim(longitude), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN TRY_CAST(round(CAST(regexp_extract(trim(longitude), '^([+-]?[0-9]*(\.[0-9]{0,7})?)', 1) AS DECIMAL(38,7)), 6) AS DECIMAL(9,6)) END AS longitude,
       CASE WHEN regexp_matches(trim(latitude), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN TRY_CAST(round(CAST(regexp_extract(trim(latitude), '^([+-]?[0-9]*(\.[0-9]{0,7})?)', 1) AS DECIMAL(38,7)), 6) AS DECIMAL(9,6)) END AS latitude
FROM stations
