-- Raw rows the schedule rejects, with the first failing check.
WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(appointment_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2})?')
         THEN try_cast(appointment_time AS TIMESTAMP) END AS wall,
    CASE WHEN regexp_full_match(grab_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}')
         THEN try_cast(grab_time AS TIMESTAMP) END AS g
  FROM free_slots
), q AS (
  SELECT *, timezone('UTC', timezone('Europe/London', wall)) AS utc FROM p
)
SELECT appointment_time, age_group, center_id, test_type, grab_time, run_file, reason FROM (
  SELECT *, CASE
    WHEN center_id IS NULL THEN 'null_id'
    WHEN test_type IS NULL THEN 'null_test'
    WHEN g IS NULL THEN 'bad_grab'
    WHEN wall IS NULL THEN 'bad_appointment'
    WHEN timezone('Europe/London', timezone('UTC', utc)) <> wall THEN 'nonexistent_local_time'
    WHEN timezone('Europe/London', timezone('UTC', utc + INTERVAL 1 HOUR)) = wall
      OR timezone('Europe/London', timezone('UTC', utc - INTERVAL 1 HOUR)) = wall THEN 'ambiguous_local_time'
  END AS reason FROM q
) WHERE reason IS NOT NULL
