-- uses: series_bounds
SELECT id, test, point, CASE WHEN hour(point) = 0 THEN strftime(point, '%a %d %b') ELSE strftime(point, '%H:%M') END AS label
FROM (SELECT id, test, unnest(generate_series(date_trunc('day', lo), date_trunc('day', hi), INTERVAL 12 HOUR)) AS point FROM series_bounds)
