-- uses: centers_by_test_types
-- Equal-width bins over [0.5, 3.5], 9 bins, last bin closed.
WITH v AS (SELECT CAST(n_tests AS DOUBLE) AS x FROM centers_by_test_types),
b AS (SELECT least(CAST(floor((x - 0.5) / (3.0 / 9)) AS INTEGER), 8) AS bin FROM v WHERE x BETWEEN 0.5 AND 3.5)
SELECT g.bin, 0.5 + g.bin * (3.0 / 9) AS lower, 0.5 + (g.bin + 1) * (3.0 / 9) AS upper, count(b.bin) AS count
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(9)) g LEFT JOIN b USING (bin) GROUP BY g.bin
