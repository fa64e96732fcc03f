-- uses: history_all_slots
-- Status changes after each slot's first sighting, by local weekday and hour.
WITH changes AS (
  SELECT grab, status, lag(status) OVER (PARTITION BY id, test, appointment ORDER BY grab) AS before
  FROM (SELECT *, min(grab) FILTER (status = 'available') OVER (PARTITION BY id, test, appointment) AS posted
        FROM history_all_slots)
  WHERE grab >= posted
), events AS (
  SELECT grab, CAST(status = 'booked' AS INT) AS b, CAST(status = 'available' AS INT) AS c, 0 AS r FROM changes WHERE before <> status
  UNION ALL SELECT DISTINCT grab, 0, 0, 1 FROM schedule
), local AS (SELECT *, timezone('Europe/London', timezone('UTC', grab)) AS t FROM events)
SELECT w.weekday, h.hour, coalesce(sum(b), 0)::BIGINT AS bookings, coalesce(sum(c), 0)::BIGINT AS cancellations,
       coalesce(sum(r), 0)::BIGINT AS runs
FROM range(1, 8) w(weekday) CROSS JOIN range(24) h(hour)
LEFT JOIN local ON isodow(t) = w.weekday AND hour(t) = h.hour
GROUP BY w.weekday, h.hour
