-- uses: final_status
-- Booked share of past slots per series and local appointment hour.
SELECT id, test, appointment_hour,
       count(*) FILTER (WHERE final_status = 'booked') AS booked,
       count(*) FILTER (WHERE final_status = 'available') AS available,
       (100 * count(*) FILTER (WHERE final_status = 'booked')) // count(*) AS occupancy_rate
FROM (SELECT *, date_trunc('hour', timezone('Europe/London', timezone('UTC', appointment))) AS appointment_hour FROM final_status)
GROUP BY id, test, appointment_hour
