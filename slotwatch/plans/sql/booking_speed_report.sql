-- uses: history_all_slots
-- Median time from posting to first booking per center, unbooked slots counting up to their last run.
WITH posted AS (
  SELECT id, test, appointment, min(grab) FILTER (status = 'available') AS f, max(grab) AS last_grab FROM history_all_slots GROUP BY ALL
), slots AS (
  SELECT p.id, p.test, p.appointment, p.f, p.last_grab, min(h.grab) AS b
  FROM posted p LEFT JOIN history_all_slots h
    ON h.id = p.id AND h.test = p.test AND h.appointment = p.appointment AND h.status = 'booked' AND h.grab > p.f
  WHERE p.f > (SELECT min(grab) FROM schedule s WHERE s.id = p.id AND s.test = p.test) GROUP BY ALL
), timed AS (
  SELECT *, date_diff('second', f, coalesce(b, last_grab)) / 3600.0 AS hours,
         date_diff('day', CAST(timezone('Europe/London', timezone('UTC', f)) AS DATE),
                   CAST(timezone('Europe/London', timezone('UTC', appointment)) AS DATE)) AS days
  FROM slots
), steps AS (
  SELECT u.id, u.hours, u.d, count(*) AS n
  FROM (SELECT id, hours, count(*) AS d FROM timed WHERE b IS NOT NULL GROUP BY ALL) u
  JOIN timed t ON t.id = u.id AND t.hours >= u.hours GROUP BY ALL
), medians AS (
  SELECT id, min(hours) AS median_hours
  FROM (SELECT id, hours, product(1 - d / n) OVER (PARTITION BY id ORDER BY hours) AS free FROM steps)
  WHERE free <= 0.5 + 1e-9 GROUP BY id
), located AS (
  SELECT center_id AS id, arg_max({'lat': latitude, 'lon': longitude}, (grab_time, latitude, longitude)) AS c
  FROM centers WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY center_id
)
SELECT t.id, count(*) AS slots, count(b) AS booked, median_hours, count(DISTINCT test) AS tests, avg(days) AS mean_open_window,
  2 * 6371.0 * asin(sqrt(pow(sin(radians(c.lat - 52.4081) / 2), 2)
    + cos(radians(52.4081)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - -1.5106) / 2), 2))) AS distance_km,
  row_number() OVER (ORDER BY median_hours NULLS LAST, t.id)::INT AS rank
FROM timed t LEFT JOIN medians USING (id) LEFT JOIN located USING (id) GROUP BY t.id, median_hours, c
