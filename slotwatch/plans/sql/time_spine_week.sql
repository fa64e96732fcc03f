-- uses: series_bounds
WITH d AS (
  SELECT id, test, CAST(lo AS DATE) AS lo_d, CAST(hi AS DATE) AS hi_d FROM series_bounds
), pts AS (
  SELECT id, test, lo_d AS day FROM d
  UNION SELECT id, test, hi_d FROM d
  UNION SELECT id, test, day FROM (
    SELECT id, test, CAST(unnest(generate_series(lo_d, hi_d, INTERVAL 1 DAY)) AS DATE) AS day FROM d
  ) WHERE isodow(day) = 1
)
SELECT id, test, CAST(day AS TIMESTAMP) AS point, strftime(CAST(day AS TIMESTAMP), '%a %d %b') AS label FROM pts
