-- uses: schedule, wave_centers, wave_open_window
-- Per series: the waves its center posted in, and its horizon over both waves.
WITH series AS (SELECT DISTINCT id, test FROM schedule),
cohorts AS (
  SELECT id, bool_or(wave = 1) AS w1, bool_or(wave = 2) AS w2 FROM wave_centers GROUP BY id
), labelled AS (
  SELECT s.id, s.test,
         CASE WHEN c.w1 AND c.w2 THEN '1+2' WHEN c.w1 THEN '1' WHEN c.w2 THEN '2' ELSE 'none' END AS cohort
  FROM series s LEFT JOIN cohorts c USING (id)
)
SELECT l.id, l.test, l.cohort, CASE WHEN l.cohort <> 'none' THEN h.horizon END AS horizon
FROM labelled l LEFT JOIN (SELECT * FROM wave_open_window WHERE scope = '1+2') h USING (id, test)
