-- Typed, deduplicated schedule: one row per (id, test, appointment, grab),
-- appointment converted from London wall time to UTC; rows with missing keys,
-- unreadable times or wall times in a skipped or repeated hour are left out.
SELECT id, test, max(age_group) AS age_group, appointment, grab
FROM (
  SELECT center_id AS id, test_type AS test, age_group, wall, grab,
         timezone('UTC', timezone('Europe/London', wall)) AS appointment
  FROM (
    SELECT center_id, test_type, age_group,
           CASE WHEN regexp_full_match(appointment_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2})?')
                THEN try_cast(appointment_time AS TIMESTAMP) END AS wall,
           CASE WHEN regexp_full_match(grab_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}')
                THEN try_cast(grab_time AS TIMESTAMP) END AS grab
    FROM free_slots
  )
  WHERE center_id IS NOT NULL AND test_type IS NOT NULL AND grab IS NOT NULL AND wall IS NOT NULL
)
WHERE timezone('Europe/London', timezone('UTC', appointment)) = wall
  AND timezone('Europe/London', timezone('UTC', appointment + INTERVAL 1 HOUR)) <> wall
  AND timezone('Europe/London', timezone('UTC', appointment - INTERVAL 1 HOUR)) <> wall
GROUP BY id, test, appointment, grab
