-- uses: activity
SELECT DISTINCT id, test, action, appointment, grab FROM activity
