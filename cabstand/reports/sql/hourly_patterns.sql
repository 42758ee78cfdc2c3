SELECT pickup_hour, day_of_week, count(*) AS trip_count,
       round_even(sum(total_c) / count(*), 0) / 100 AS avg_fare,
       round_even(sum(tip_c) / count(*), 0) / 100 AS avg_tip
FROM reported GROUP BY ALL ORDER BY day_of_week, pickup_hour
