-- uses: activity
SELECT id, test, appointment, min(grab) AS grab, arg_min(action, grab) AS action FROM activity GROUP BY ALL
