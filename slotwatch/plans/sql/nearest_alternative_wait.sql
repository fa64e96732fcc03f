-- uses: free_slots, schedule, next_free_wait
-- Waits of each series compared with those of the nearest other center with the same test.
WITH place AS (
  SELECT center_id AS id, latitude, longitude FROM centers WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY center_id ORDER BY grab_time DESC, latitude DESC, longitude DESC) = 1
), series AS (
  SELECT DISTINCT n.id, n.test, latitude, longitude FROM next_free_wait n JOIN place p ON p.id = n.id
), pairs AS (
  SELECT a.id, a.test, b.id AS other_id,
         2 * 6371.0 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS distance_km
  FROM series a JOIN series b ON a.test = b.test AND a.id <> b.id
), nearest AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY id, test ORDER BY distance_km, other_id) = 1
), compared AS (
  SELECT n.id, n.test, n.other_id, n.distance_km, date_diff('second', b.next_appointment, a.next_appointment) / 3600 AS gain
  FROM nearest n
  LEFT JOIN (next_free_wait a JOIN next_free_wait b ON a.test = b.test AND a.grab = b.grab)
    ON a.id = n.id AND a.test = n.test AND b.id = n.other_id
)
SELECT id, test, other_id, distance_km, count(gain) AS runs, count(*) FILTER (gain > 0) AS sooner_runs, avg(gain) FILTER (gain > 0) AS mean_gain_hours
FROM compared GROUP BY id, test, other_id, distance_km
