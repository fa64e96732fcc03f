-- uses: schedule
SELECT id, records, CAST(row_number() OVER (ORDER BY records, id) AS INTEGER) AS rank
FROM (SELECT id, count(*) AS records FROM schedule GROUP BY id)
