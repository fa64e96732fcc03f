-- uses: schedule
-- Stretches of consecutive series runs that list a slot, and the run after each.
WITH runs AS (
  SELECT *, row_number() OVER w AS n, lead(grab) OVER w AS next_grab
  FROM (SELECT DISTINCT id, test, grab FROM schedule) WINDOW w AS (PARTITION BY id, test ORDER BY grab)
), seen AS (
  SELECT s.id, s.test, s.appointment, s.grab,
         r.n - row_number() OVER (PARTITION BY s.id, s.test, s.appointment ORDER BY s.grab) AS stretch
  FROM schedule s JOIN runs r USING (id, test, grab)
), stretches AS (
  SELECT id, test, appointment, min(grab) AS from_grab, max(grab) AS to_grab, count(*) AS runs
  FROM seen GROUP BY id, test, appointment, stretch
)
SELECT s.*, r.next_grab AS gone_grab FROM stretches s JOIN runs r ON r.id = s.id AND r.test = s.test AND r.grab = s.to_grab
