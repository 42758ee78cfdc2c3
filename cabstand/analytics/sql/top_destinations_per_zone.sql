SELECT pulocationid, CAST(row_number() OVER (PARTITION BY pulocationid ORDER BY trip_count DESC, dolocationid) AS INT) AS place,
       dolocationid, coalesce(origin.zone_name, '') AS pickup_zone, coalesce(destination.zone_name, '') AS dropoff_zone,
       trip_count, trip_count / sum(trip_count) OVER (PARTITION BY pulocationid) AS origin_share
FROM (SELECT pulocationid, dolocationid, count(*) AS trip_count FROM reported GROUP BY ALL)
LEFT JOIN taxi_zones AS origin ON origin.locationid = pulocationid
LEFT JOIN taxi_zones AS destination ON destination.locationid = dolocationid
QUALIFY place <= 3
