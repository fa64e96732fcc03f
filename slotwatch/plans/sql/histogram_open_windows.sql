-- uses: wave_open_window
-- Equal-width bins over [0, 160], 80 bins, last bin closed.
WITH v AS (SELECT CAST(horizon AS DOUBLE) AS x FROM wave_open_window WHERE scope = '1+2'),
b AS (SELECT least(CAST(floor((x - 0) / 2.0) AS INTEGER), 79) AS bin FROM v WHERE x BETWEEN 0 AND 160)
SELECT g.bin, g.bin * 2.0 AS lower, (g.bin + 1) * 2.0 AS upper, count(b.bin) AS count
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(80)) g LEFT JOIN b USING (bin) GROUP BY g.bin
