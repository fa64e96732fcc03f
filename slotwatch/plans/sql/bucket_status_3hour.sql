-- uses: history
-- History rows with the local bucket of the grab and whether any grab of the
-- slot in that bucket found it booked.
SELECT id, test, appointment, grab, status, bucket,
       bool_or(status = 'booked') OVER (PARTITION BY id, test, appointment, bucket) AS bucket_booked
FROM (SELECT *, date_trunc('day', w) + to_hours(CAST(hour(w) // 3 * 3 AS BIGINT)) AS bucket
      FROM (SELECT *, timezone('Europe/London', timezone('UTC', grab)) AS w FROM history))
