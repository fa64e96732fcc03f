-- uses: activity
-- Per series: cancellations, those followed by a booking of the same slot,
-- and the mean hours between the two.
WITH n AS (
  SELECT id, test, action, grab,
         lead(action) OVER w AS next_action, lead(grab) OVER w AS next_grab
  FROM activity
  WINDOW w AS (PARTITION BY id, test, appointment ORDER BY grab)
)
SELECT id, test, count(*) AS cancellations,
       count(*) FILTER (WHERE next_action = 'book') AS rebooked,
       avg(CASE WHEN next_action = 'book' THEN date_diff('second', grab, next_grab) / 3600.0 END) AS mean_rebook_hours
FROM n WHERE action = 'cancel' GROUP BY id, test
