-- uses: final_status
-- Every past slot with the booked rates of its series, series-day and series-hour.
WITH f AS (
  SELECT *, CAST(timezone('Europe/London', timezone('UTC', appointment)) AS DATE) AS appointment_day,
         date_trunc('hour', timezone('Europe/London', timezone('UTC', appointment))) AS appointment_hour
  FROM final_status
)
SELECT id, test, appointment, final_status, appointment_day, appointment_hour,
  (100 * count(*) FILTER (WHERE final_status = 'booked') OVER (PARTITION BY id, test)) // count(*) OVER (PARTITION BY id, test) AS occupancy_rate,
  (100 * count(*) FILTER (WHERE final_status = 'booked') OVER (PARTITION BY id, test, appointment_day)) // count(*) OVER (PARTITION BY id, test, appointment_day) AS daily_rate,
  (100 * count(*) FILTER (WHERE final_status = 'booked') OVER (PARTITION BY id, test, appointment_hour)) // count(*) OVER (PARTITION BY id, test, appointment_hour) AS hourly_rate
FROM f
