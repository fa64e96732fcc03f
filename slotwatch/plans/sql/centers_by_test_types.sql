-- uses: schedule
SELECT id, n_tests, CAST(row_number() OVER (ORDER BY n_tests, id) AS INTEGER) AS rank
FROM (SELECT id, count(DISTINCT test) AS n_tests FROM schedule GROUP BY id)
