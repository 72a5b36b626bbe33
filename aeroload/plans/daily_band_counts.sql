-- Daily-panel rows per dated day and band.
WITH /*warehouse*/
x AS (SELECT 1)
SELECT date, load_int, COUNT(*) AS rows FROM banded GROUP BY date, load_int
