-- uses: open_window
-- Most common lead and local hour at which each series opens a new appointment date.
WITH dates AS (
  SELECT *, min(first_appearance) OVER (PARTITION BY id, test, appointment_date) AS opening,
         min(first_appearance) OVER (PARTITION BY id, test) AS start
  FROM open_window
), opened AS (
  SELECT id, test, appointment_date, timezone('Europe/London', timezone('UTC', opening)) AS t,
         count(*) AS slots, count(*) FILTER (first_appearance = opening) AS at_once
  FROM dates WHERE opening <> start GROUP BY ALL
), pairs AS (
  SELECT id, test, date_diff('day', CAST(t AS DATE), appointment_date)::INT AS days_ahead, hour(t)::INT AS hour, count(*) AS n
  FROM opened GROUP BY ALL
), best AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY id, test ORDER BY n DESC, days_ahead, hour) = 1
)
SELECT b.id, b.test, count(*) AS dates, b.days_ahead, b.hour, b.n / count(*) AS rule_share, sum(at_once) / sum(slots) AS at_once_share
FROM best b JOIN opened USING (id, test) GROUP BY b.id, b.test, b.days_ahead, b.hour, b.n
