-- uses: schedule
SELECT id, test, CAST(appointment AS DATE) AS appointment_date, min(grab) AS first_posting FROM schedule GROUP BY ALL
