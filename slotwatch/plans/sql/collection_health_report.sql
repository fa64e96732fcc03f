-- uses: schedule
-- Per run: the gap before it, what it lists, and the series that only earlier and later runs list.
WITH texts AS (
  SELECT grab_time, NULL AS center_id, 1 AS raw FROM free_slots UNION ALL SELECT grab_time, center_id, 0 FROM centers
), runs AS (
  SELECT try_cast(grab_time AS TIMESTAMP) AS grab, sum(raw)::BIGINT AS raw_rows, count(DISTINCT center_id) AS centers
  FROM texts WHERE regexp_full_match(grab_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}') GROUP BY 1 HAVING grab IS NOT NULL
), spans AS (SELECT id, test, min(grab) AS lo, max(grab) AS hi FROM schedule GROUP BY id, test),
listed AS (SELECT grab, count(*) AS slots, count(DISTINCT (id, test)) AS series FROM schedule GROUP BY grab)
SELECT r.grab, date_diff('minute', lag(r.grab) OVER (ORDER BY r.grab), r.grab) AS gap_minutes, r.raw_rows,
       coalesce(l.slots, 0) AS slots, coalesce(l.series, 0) AS series,
       (SELECT count(*) FROM spans p WHERE p.lo < r.grab AND p.hi > r.grab)
         - (SELECT count(DISTINCT (s.id, s.test)) FROM schedule s JOIN spans p USING (id, test)
            WHERE s.grab = r.grab AND p.lo < r.grab AND p.hi > r.grab) AS absent_series,
       r.centers
FROM runs r LEFT JOIN listed l USING (grab)
