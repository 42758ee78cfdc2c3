SELECT CAST(trunc(coalesce(passenger_count, 0)) AS INT) AS passengers, count(*) AS trip_count,
       round_even(sum(distance_c) / count(*), 0) / 100 AS avg_distance,
       round_even(sum(total_c) / count(*), 0) / 100 AS avg_fare,
       round_even(sum(tip_c) / count(*), 0) / 100 AS avg_tip
FROM reported WHERE good_passengers GROUP BY ALL ORDER BY passengers
