-- Reports whose first arrival is more than seven days after the day they measure.
WITH /*warehouse*/
r AS (SELECT id, location, date, fetched_at FROM page_fields WHERE endpoint = 'pollens'),
f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, date NULLS LAST, location NULLS FIRST) AS rn FROM r)
  WHERE rn = 1
),
d AS (
  SELECT id, location, fetched_at,
         CASE WHEN regexp_matches(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$')
              THEN TRY_CAST(regexp_extract(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' ||
                            lpad(regexp_extract(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' ||
                            lpad(regexp_extract(trim(date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0') AS DATE) END AS date
  FROM f
)
SELECT id, location, date, fetched_at, CAST(CAST(timezone('UTC', fetched_at) AS DATE) - date AS INTEGER) AS days_late
FROM d WHERE date IS NOT NULL AND CAST(timezone('UTC', fetched_at) AS DATE) - date > 7
