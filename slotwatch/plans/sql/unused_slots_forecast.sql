-- uses: free_slots, schedule, final_status
-- Slots free at the last run, weighed by how often past slots as far ahead went unused.
WITH leads AS (
  SELECT *, date_diff('second', grab, appointment) // 86400 AS lead, max(grab) OVER () AS last FROM schedule
), rates AS (
  SELECT l.id, l.test, l.lead, avg(CASE WHEN f.final_status = 'available' THEN 1.0 ELSE 0.0 END) AS rate
  FROM leads l JOIN final_status f USING (id, test, appointment) WHERE l.grab <= l.appointment GROUP BY ALL
)
SELECT id, test, CAST(timezone('Europe/London', timezone('UTC', appointment)) AS DATE) AS day, count(*) AS free,
       count(*) - count(rate) AS unknown, coalesce(sum(rate), 0.0) AS expected_unused
FROM leads LEFT JOIN rates USING (id, test, lead) WHERE grab = last AND appointment > last GROUP BY ALL
