-- uses: schedule
SELECT id, test, age_group, appointment, grab FROM schedule
