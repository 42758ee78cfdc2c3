WITH daily AS (
    SELECT coalesce(borough, '') AS borough, trip_date, count(*) AS trips, sum(total_c) AS revenue_c
    FROM reported LEFT JOIN taxi_zones ON locationid = pulocationid GROUP BY ALL
),
calendar AS (
    SELECT borough, CAST(unnest(generate_series(DATE '2019-01-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS trip_date
    FROM (SELECT DISTINCT borough FROM daily)
)
SELECT borough, trip_date, coalesce(trips, 0) AS trip_count, coalesce(revenue_c, 0) / 100 AS total_revenue,
       avg(trip_count) OVER (PARTITION BY borough ORDER BY trip_date ROWS 6 PRECEDING) AS trips_7d,
       sum(coalesce(revenue_c, 0)) OVER (PARTITION BY borough, year(trip_date) ORDER BY trip_date) / 100 AS revenue_ytd
FROM calendar LEFT JOIN daily USING (borough, trip_date)
