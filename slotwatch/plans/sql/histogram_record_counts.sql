-- uses: centers_by_records
-- Equal-width bins over [0, 1000000], 80 bins, last bin closed.
WITH v AS (SELECT CAST(records AS DOUBLE) AS x FROM centers_by_records),
b AS (SELECT least(CAST(floor(x / 12500.0) AS INTEGER), 79) AS bin FROM v WHERE x BETWEEN 0 AND 1000000)
SELECT g.bin, g.bin * 12500.0 AS lower, (g.bin + 1) * 12500.0 AS upper, count(b.bin) AS count
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(80)) g LEFT JOIN b USING (bin) GROUP BY g.bin
