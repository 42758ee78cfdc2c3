WITH daily AS (
    SELECT trip_date, coalesce(borough, '') AS series, count(*) AS trips, sum(round_even(tolls_amount * 100, 0)) / 100 AS tolls
    FROM conformed LEFT JOIN taxi_zones ON locationid = pulocationid
    WHERE source_table IN ('trips_raw', 'trips_recent') GROUP BY ALL
)
SELECT 'peak_daily_trips' AS chart, CAST(date_trunc('month', trip_date) AS DATE) AS x, series, CAST(max(trips) AS DOUBLE) AS y
FROM daily GROUP BY ALL
UNION ALL SELECT 'avg_daily_tolls', CAST(date_trunc('year', trip_date) AS DATE), series, avg(tolls) FROM daily GROUP BY ALL
UNION ALL (SELECT 'top_toll_days', trip_date, series, tolls FROM daily ORDER BY tolls DESC, trip_date, series LIMIT 25)
