-- uses: past_slots
-- History computed on the past slots alone: grabs and cutoff come from them.
WITH grabs AS (SELECT DISTINCT id, test, grab FROM past_slots),
slots AS (
  SELECT DISTINCT id, test, appointment FROM past_slots
  WHERE appointment <= (SELECT max(grab) FROM past_slots)
)
SELECT s.id, s.test, s.appointment, g.grab,
       CASE WHEN o.grab IS NULL THEN 'booked' ELSE 'available' END AS status
FROM slots s
JOIN grabs g ON g.id = s.id AND g.test = s.test AND g.grab <= s.appointment
LEFT JOIN past_slots o
  ON o.id = s.id AND o.test = s.test AND o.appointment = s.appointment AND o.grab = g.grab
