SELECT month, count(*) AS trip_count, sum(total_c) / 100 AS total_revenue,
       round_even(sum(total_c) / count(*), 0) / 100 AS avg_fare,
       round_even(sum(distance_c) / count(*), 0) / 100 AS avg_distance
FROM reported GROUP BY ALL ORDER BY month
