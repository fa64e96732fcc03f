-- uses: booking_speed_report
-- Rank correlation of center features with the median time to a booking.
WITH long AS (
  SELECT f.feature, CASE f.feature WHEN 'distance_km' THEN distance_km WHEN 'tests' THEN tests
                                   WHEN 'slots' THEN slots ELSE mean_open_window END AS value,
         coalesce(median_hours, 'inf'::DOUBLE) AS hours
  FROM booking_speed_report CROSS JOIN (VALUES ('distance_km'), ('tests'), ('slots'), ('mean_open_window')) f(feature)
), kept AS (SELECT * FROM long WHERE value IS NOT NULL), ranks AS (
  SELECT k.feature,
    (SELECT count(*) FILTER (o.value < k.value) + (count(*) FILTER (o.value = k.value) + 1) / 2 FROM kept o WHERE o.feature = k.feature) AS x,
    (SELECT count(*) FILTER (o.hours < k.hours) + (count(*) FILTER (o.hours = k.hours) + 1) / 2 FROM kept o WHERE o.feature = k.feature) AS y
  FROM kept k
)
SELECT f.feature, count(x) AS centers, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (VALUES ('distance_km'), ('tests'), ('slots'), ('mean_open_window')) f(feature) LEFT JOIN ranks USING (feature) GROUP BY f.feature
