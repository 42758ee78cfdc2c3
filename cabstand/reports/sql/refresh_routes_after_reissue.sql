SELECT pulocationid, dolocationid, count(*) AS trip_count,
       round_even(sum(total_c) / count(*), 0) / 100 AS avg_fare,
       round_even(sum(distance_c) / count(*), 0) / 100 AS avg_distance
FROM corrected WHERE year(pickup) BETWEEN 2019 AND 2023
GROUP BY ALL ORDER BY trip_count DESC, pulocationid, dolocationid LIMIT 25
