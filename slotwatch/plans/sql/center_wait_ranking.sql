-- uses: next_free_wait
SELECT id, mean_wait_hours, CAST(row_number() OVER (ORDER BY mean_wait_hours DESC, id) AS INTEGER) AS rank
FROM (SELECT id, avg(wait_seconds / 3600.0) AS mean_wait_hours FROM next_free_wait GROUP BY id)
