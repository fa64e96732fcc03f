-- uses: schedule
-- Past-slot history starting at each slot's first sighting.
WITH grabs AS (SELECT DISTINCT id, test, grab FROM schedule),
slots AS (
  SELECT id, test, appointment, min(grab) AS first_seen FROM schedule
  WHERE appointment <= (SELECT max(grab) FROM schedule)
  GROUP BY id, test, appointment
)
SELECT s.id, s.test, s.appointment, g.grab,
       CASE WHEN o.grab IS NULL THEN 'booked' ELSE 'available' END AS status
FROM slots s
JOIN grabs g ON g.id = s.id AND g.test = s.test AND g.grab <= s.appointment AND g.grab >= s.first_seen
LEFT JOIN schedule o
  ON o.id = s.id AND o.test = s.test AND o.appointment = s.appointment AND o.grab = g.grab
