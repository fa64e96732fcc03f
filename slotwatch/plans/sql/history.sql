-- uses: schedule
-- Past slots paired with every grab of their series up to the slot time,
-- available when listed at that grab, else booked.
WITH grabs AS (SELECT DISTINCT id, test, grab FROM schedule),
slots AS (
  SELECT DISTINCT id, test, appointment FROM schedule
  WHERE appointment <= (SELECT max(grab) FROM schedule)
)
SELECT s.id, s.test, s.appointment, g.grab,
       CASE WHEN o.grab IS NULL THEN 'booked' ELSE 'available' END AS status
FROM slots s
JOIN grabs g ON g.id = s.id AND g.test = s.test AND g.grab <= s.appointment
LEFT JOIN schedule o
  ON o.id = s.id AND o.test = s.test AND o.appointment = s.appointment AND o.grab = g.grab
