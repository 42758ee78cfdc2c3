SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, pulocationid, dolocationid) AS INT) AS place, pulocationid, dolocationid,
       coalesce(origin.zone_name, '') AS pickup_zone, coalesce(destination.zone_name, '') AS dropoff_zone,
       trip_count, round_even(revenue_c / trip_count, 0) / 100 AS avg_fare
FROM (SELECT pulocationid, dolocationid, count(*) AS trip_count, sum(total_c) AS revenue_c FROM reported GROUP BY ALL)
LEFT JOIN taxi_zones AS origin ON origin.locationid = pulocationid
LEFT JOIN taxi_zones AS destination ON destination.locationid = dolocationid
QUALIFY place <= 25
