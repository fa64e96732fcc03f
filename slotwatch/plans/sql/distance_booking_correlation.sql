-- uses: final_status
-- Correlation across centers of distance from (52.4081, -1.5106) and booked share.
WITH coords AS (
  SELECT center_id AS id, arg_max(latitude, (grab_time, latitude, longitude)) AS lat,
         arg_max(longitude, (grab_time, latitude, longitude)) AS lon
  FROM centers WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY center_id
), shares AS (
  SELECT id, avg(CASE WHEN final_status = 'booked' THEN 1.0 ELSE 0.0 END) AS booked_share FROM final_status GROUP BY id
), pts AS (
  SELECT s.booked_share,
    2 * 6371.0 * asin(sqrt(pow(sin(radians(c.lat - 52.4081) / 2), 2)
      + cos(radians(52.4081)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - -1.5106) / 2), 2))) AS d
  FROM shares s JOIN coords c USING (id)
)
SELECT count(*) AS centers,
  CASE WHEN count(*) >= 2 AND stddev_pop(d) > 0 AND stddev_pop(booked_share) > 0 THEN corr(d, booked_share) END AS correlation
FROM pts
