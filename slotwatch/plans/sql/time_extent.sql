-- uses: schedule
SELECT count(*) AS rows, min(grab) AS first_grab, max(grab) AS last_grab,
       date_diff('second', min(grab), max(grab)) AS grab_span_seconds,
       min(appointment) AS first_appointment, max(appointment) AS last_appointment,
       date_diff('second', min(appointment), max(appointment)) AS appointment_span_seconds
FROM schedule
