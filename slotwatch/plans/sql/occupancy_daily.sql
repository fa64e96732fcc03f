-- uses: final_status
-- Booked share of past slots per series and local appointment day.
SELECT id, test, appointment_day,
       count(*) FILTER (WHERE final_status = 'booked') AS booked,
       count(*) FILTER (WHERE final_status = 'available') AS available,
       (100 * count(*) FILTER (WHERE final_status = 'booked')) // count(*) AS occupancy_rate
FROM (SELECT *, CAST(timezone('Europe/London', timezone('UTC', appointment)) AS DATE) AS appointment_day FROM final_status)
GROUP BY id, test, appointment_day
