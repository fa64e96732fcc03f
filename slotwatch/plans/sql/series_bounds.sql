-- uses: schedule
-- Each series' appointment range as local wall time, padded 3 hours each way.
SELECT id, test, min(w) - INTERVAL 3 HOUR AS lo, max(w) + INTERVAL 3 HOUR AS hi
FROM (SELECT id, test, timezone('Europe/London', timezone('UTC', appointment)) AS w FROM schedule) GROUP BY ALL
