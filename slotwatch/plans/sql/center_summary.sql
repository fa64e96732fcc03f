-- uses: schedule
SELECT id, n_tests, records, CAST(row_number() OVER (ORDER BY n_tests, records, id) AS INTEGER) AS rank
FROM (SELECT id, count(DISTINCT test) AS n_tests, count(*) AS records FROM schedule GROUP BY id)
