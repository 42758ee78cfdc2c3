WITH airports AS (SELECT locationid FROM taxi_zones WHERE service_zone = 'Airport'),
marked AS (SELECT *, pulocationid IN (FROM airports) AS leaves, dolocationid IN (FROM airports) AS arrives FROM reported)
SELECT month, CASE WHEN leaves AND arrives THEN 'between' WHEN leaves THEN 'from' WHEN arrives THEN 'to' ELSE 'none' END AS direction,
       count(*) AS trip_count, round_even(sum(total_c) / count(*), 0) / 100 AS avg_fare,
       round_even(sum(distance_c) / count(*), 0) / 100 AS avg_distance,
       sum(round_even(coalesce(airport_fee, 0) * 100, 0)) / 100 AS airport_fees
FROM marked GROUP BY ALL
