-- uses: free_slots, schedule, next_free_wait
-- Each run at which a series' next free appointment is earlier than at its run before.
SELECT id, test, grab, appointment, previous_grab, previous_appointment,
       date_diff('second', appointment, previous_appointment) / 3600 AS gained_hours
FROM (
  SELECT id, test, grab, next_appointment AS appointment,
         lag(grab) OVER series AS previous_grab, lag(next_appointment) OVER series AS previous_appointment
  FROM next_free_wait WINDOW series AS (PARTITION BY id, test ORDER BY grab)
) WHERE appointment < previous_appointment
