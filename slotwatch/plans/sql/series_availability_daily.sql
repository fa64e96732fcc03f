-- uses: free_slots, schedule
-- Per series and local day of collection, runs that list the series, and those that list that day.
WITH listed AS (
  SELECT id, test, grab, CAST(timezone('Europe/London', timezone('UTC', grab)) AS DATE) AS day,
         CAST(timezone('Europe/London', timezone('UTC', appointment)) AS DATE) AS wanted
  FROM schedule
), days AS (SELECT day, count(DISTINCT grab) AS runs FROM listed GROUP BY day)
SELECT s.id, s.test, d.day, d.runs, count(DISTINCT l.grab) AS listed_runs,
       count(DISTINCT l.grab) / d.runs AS availability,
       count(DISTINCT l.grab) FILTER (l.wanted = l.day) AS same_day_runs,
       count(DISTINCT l.grab) FILTER (l.wanted = l.day) / nullif(count(DISTINCT l.grab), 0) AS same_day_share
FROM (SELECT DISTINCT id, test FROM listed) s CROSS JOIN days d
LEFT JOIN listed l ON l.id = s.id AND l.test = s.test AND l.day = d.day
GROUP BY s.id, s.test, d.day, d.runs
