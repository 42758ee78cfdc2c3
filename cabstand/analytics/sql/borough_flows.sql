SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY pickup_year, pickup_borough) AS origin_share
FROM (
    SELECT CAST(year(pickup) AS INT) AS pickup_year, coalesce(origin.borough, '') AS pickup_borough,
           coalesce(destination.borough, '') AS dropoff_borough, count(*) AS trip_count,
           sum(total_c) / 100 AS total_revenue, round_even(sum(total_c) / count(*), 0) / 100 AS avg_fare
    FROM reported
    LEFT JOIN taxi_zones AS origin ON origin.locationid = pulocationid
    LEFT JOIN taxi_zones AS destination ON destination.locationid = dolocationid
    GROUP BY ALL
)
