-- uses: schedule
SELECT id, test, appointment, min(grab) AS first_appearance FROM schedule GROUP BY ALL
