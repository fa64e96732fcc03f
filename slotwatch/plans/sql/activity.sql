-- uses: history
-- Status changes between consecutive grabs of each slot's history.
SELECT id, test, appointment, grab, previous_grab,
       CASE WHEN status = 'booked' THEN 'book' ELSE 'cancel' END AS action
FROM (
  SELECT *, lag(status) OVER w AS prev_status, lag(grab) OVER w AS previous_grab
  FROM history
  WINDOW w AS (PARTITION BY id, test, appointment ORDER BY grab)
)
WHERE prev_status IS NOT NULL AND prev_status <> status
