-- Report date text as calendar dates; text that is not a real year-month-day gives NULL.
SELECT id, date AS date_text, CASE WHEN regexp_matches(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' || lpad(regexp_extract(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' || lpad(regexp_extract(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE) END AS date FROM pollen_reports
