-- uses: activity
SELECT id, test, action, count(*) AS actions FROM activity GROUP BY ALL
