-- uses: open_window, posting_waves
-- Per scope and series, the open window of the group (by window) whose earliest
-- appointment is latest; the larger window on a tie.
WITH scoped AS (
  SELECT CAST(w.wave AS VARCHAR) AS scope, o.* FROM open_window o JOIN posting_waves w USING (first_appearance)
  UNION ALL
  SELECT '1+2' AS scope, o.* FROM open_window o JOIN posting_waves w USING (first_appearance)
), groups AS (
  SELECT scope, id, test, open_window, min(appointment) AS start FROM scoped GROUP BY ALL
)
SELECT scope, id, test, open_window AS horizon FROM (
  SELECT *, row_number() OVER (PARTITION BY scope, id, test ORDER BY start DESC, open_window DESC) AS rn FROM groups
) WHERE rn = 1
