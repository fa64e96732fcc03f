-- uses: schedule
SELECT id, test, count(DISTINCT appointment) AS slots FROM schedule GROUP BY ALL
