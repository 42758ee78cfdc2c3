WITH pickups AS (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, pulocationid) AS INT) AS place,
           pulocationid, count(*) AS trip_count, sum(total_c) / 100 AS total_revenue
    FROM reported GROUP BY pulocationid QUALIFY place <= 30
),
places AS (
    SELECT 'top_pickups_by_count' AS chart, place, pulocationid, trip_count FROM pickups
    UNION ALL BY NAME
    SELECT 'top_dropoffs_by_count' AS chart, CAST(row_number() OVER (ORDER BY count(*) DESC, dolocationid) AS INT) AS place,
           dolocationid, count(*) AS trip_count
    FROM reported GROUP BY dolocationid QUALIFY place <= 30
    UNION ALL BY NAME
    SELECT 'busiest_routes' AS chart,
           CAST(row_number() OVER (ORDER BY count(*) DESC, pulocationid, dolocationid) AS INT) AS place,
           pulocationid, dolocationid, count(*) AS trip_count,
           round_even(sum(total_c) / count(*), 0) / 100 AS avg_fare,
           round_even(sum(distance_c) / count(*), 0) / 100 AS avg_distance
    FROM reported GROUP BY pulocationid, dolocationid QUALIFY place <= 25
    UNION ALL BY NAME
    SELECT 'revenue_by_pickup' AS chart, CAST(row_number() OVER (ORDER BY total_revenue DESC, pulocationid) AS INT) AS place,
           pulocationid, total_revenue
    FROM (SELECT pulocationid, total_revenue FROM pickups) QUALIFY place <= 15
)
SELECT chart, place, pulocationid, dolocationid, trip_count, avg_fare, avg_distance, total_revenue FROM places
