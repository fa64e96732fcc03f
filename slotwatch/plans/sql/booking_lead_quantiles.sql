-- uses: free_slots, activity
-- Quantiles of the hours between each booking and its appointment.
SELECT id, test, count(*) AS bookings,
       quantile_cont(date_diff('second', grab, appointment)::DOUBLE, 0.5) / 3600.0 AS median_hours,
       quantile_cont(date_diff('second', grab, appointment)::DOUBLE, 0.9) / 3600.0 AS p90_hours
FROM activity WHERE action = 'book' GROUP BY id, test
