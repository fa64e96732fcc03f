-- uses: history
-- Each past slot's last grab and its status there.
SELECT id, test, appointment, max(grab) AS last_grab, arg_max(status, grab) AS final_status
FROM history GROUP BY id, test, appointment
