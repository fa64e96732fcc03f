-- uses: free_slots, schedule
-- Stock of free slots at each run of a series and the run before, compared as sets.
WITH runs AS (
  SELECT id, test, grab, lag(grab) OVER (PARTITION BY id, test ORDER BY grab) AS previous_grab
  FROM (SELECT DISTINCT id, test, grab FROM schedule)
), pairs AS (
  SELECT r.id, r.test, r.grab, r.previous_grab, s.appointment,
         bool_or(s.grab = r.previous_grab AND s.appointment >= s.grab) AS old,
         bool_or(s.grab = r.grab AND s.appointment >= s.grab) AS new,
         bool_or(s.grab < r.grab) AS known
  FROM runs r JOIN schedule s ON s.id = r.id AND s.test = r.test AND s.grab <= r.grab
  WHERE r.previous_grab IS NOT NULL GROUP BY ALL
)
SELECT id, test, grab, previous_grab, count(*) FILTER (old) AS opening,
       count(*) FILTER (new AND NOT old AND NOT known) AS posted, count(*) FILTER (new AND NOT old AND known) AS returned,
       count(*) FILTER (old AND NOT new AND appointment >= grab) AS booked, count(*) FILTER (old AND NOT new AND appointment < grab) AS passed,
       count(*) FILTER (new) AS closing
FROM pairs GROUP BY id, test, grab, previous_grab
