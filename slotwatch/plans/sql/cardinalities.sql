-- uses: schedule
SELECT 'id' AS "column", count(DISTINCT id) AS distinct_count FROM schedule
UNION ALL SELECT 'test', count(DISTINCT test) FROM schedule
UNION ALL SELECT 'age_group', count(DISTINCT age_group) FROM schedule
UNION ALL SELECT 'appointment', count(DISTINCT appointment) FROM schedule
UNION ALL SELECT 'grab', count(DISTINCT grab) FROM schedule
