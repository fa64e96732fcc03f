-- uses: schedule
SELECT id, test, grab, count(DISTINCT appointment) AS slots,
       count(DISTINCT CAST(timezone('Europe/London', timezone('UTC', appointment)) AS DATE)) AS days
FROM schedule GROUP BY ALL
