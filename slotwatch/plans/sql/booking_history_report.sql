-- uses: final_status, activity
-- One row per past slot: its final status and its numbers of bookings and cancellations.
SELECT f.id, f.test, f.appointment, f.last_grab, f.final_status,
       count(*) FILTER (WHERE a.action = 'book') AS books,
       count(*) FILTER (WHERE a.action = 'cancel') AS cancels
FROM final_status f
LEFT JOIN activity a ON a.id = f.id AND a.test = f.test AND a.appointment = f.appointment
GROUP BY f.id, f.test, f.appointment, f.last_grab, f.final_status
