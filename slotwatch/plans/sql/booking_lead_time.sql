-- uses: activity
-- Hours between each booking and its appointment, summarised per series.
SELECT id, test, count(*) AS bookings,
       avg(date_diff('second', grab, appointment) / 3600.0) AS mean_lead_hours,
       min(date_diff('second', grab, appointment) / 3600.0) AS min_lead_hours,
       max(date_diff('second', grab, appointment) / 3600.0) AS max_lead_hours
FROM activity WHERE action = 'book' GROUP BY id, test
