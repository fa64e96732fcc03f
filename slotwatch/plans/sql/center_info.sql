-- uses: schedule
SELECT DISTINCT id, age_group, test FROM schedule
