-- uses: schedule
SELECT CAST(position AS INTEGER) AS position, grab FROM (
  SELECT grab, row_number() OVER (ORDER BY grab) AS position FROM (SELECT DISTINCT grab FROM schedule)
) WHERE position BETWEEN 101 AND 105
