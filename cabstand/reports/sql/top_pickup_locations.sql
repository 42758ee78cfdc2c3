SELECT pulocationid, count(*) AS trip_count,
       round_even(sum(total_c) / count(*), 0) / 100 AS avg_fare,
       round_even(sum(distance_c) / count(*), 0) / 100 AS avg_distance,
       sum(total_c) / 100 AS total_revenue
FROM reported GROUP BY ALL ORDER BY trip_count DESC, pulocationid LIMIT 30
