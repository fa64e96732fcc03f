-- uses: schedule
SELECT id, test, grab, min(appointment) AS next_appointment, date_diff('second', grab, min(appointment)) AS wait_seconds
FROM schedule WHERE appointment >= grab GROUP BY id, test, grab
