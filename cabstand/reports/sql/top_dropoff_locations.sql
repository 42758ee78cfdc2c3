SELECT dolocationid, count(*) AS trip_count,
       round_even(sum(total_c) / count(*), 0) / 100 AS avg_fare,
       sum(total_c) / 100 AS total_revenue
FROM reported GROUP BY ALL ORDER BY trip_count DESC, dolocationid LIMIT 30
