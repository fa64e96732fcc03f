-- uses: schedule
SELECT DISTINCT 'age_group' AS "column", age_group AS value FROM schedule WHERE age_group IS NOT NULL
UNION ALL SELECT DISTINCT 'test', test FROM schedule WHERE test IS NOT NULL
