-- uses: series_bounds
SELECT id, test, point, CASE WHEN hour(point) = 0 THEN strftime(point, '%a %d %H:%M') ELSE strftime(point, '%H:%M') END AS label
FROM (SELECT id, test, unnest(generate_series(
        date_trunc('day', lo) + to_hours(CAST(hour(lo) // 3 * 3 AS BIGINT)),
        date_trunc('day', hi) + to_hours(CAST(hour(hi) // 3 * 3 AS BIGINT)), INTERVAL 3 HOUR)) AS point
      FROM series_bounds)
