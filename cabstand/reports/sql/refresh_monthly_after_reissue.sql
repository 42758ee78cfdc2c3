WITH touched AS (
    SELECT month FROM latest_reissues
    UNION SELECT month FROM stored WHERE source_month IN (SELECT source_month FROM trips_reissued)
)
SELECT month, count(*) AS trip_count, sum(total_c) / 100 AS total_revenue,
       round_even(sum(total_c) / count(*), 0) / 100 AS avg_fare,
       round_even(sum(distance_c) / count(*), 0) / 100 AS avg_distance,
       month IN (SELECT month FROM touched) AS refreshed
FROM corrected WHERE year(pickup) BETWEEN 2019 AND 2023 GROUP BY month
