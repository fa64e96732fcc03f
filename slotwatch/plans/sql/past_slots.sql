-- uses: schedule
-- Schedule rows whose appointment is not after the last grab of the table.
SELECT id, test, appointment, grab FROM schedule
WHERE appointment <= (SELECT max(grab) FROM schedule)
