SELECT tpep_pickup_datetime, pulocationid, dolocationid, total_amount,
       coalesce(origin.borough, '') AS pickup_borough, coalesce(origin.zone_name, '') AS pickup_zone,
       coalesce(destination.borough, '') AS dropoff_borough, coalesce(destination.zone_name, '') AS dropoff_zone
FROM stored
LEFT JOIN taxi_zones AS origin ON origin.locationid = pulocationid
LEFT JOIN taxi_zones AS destination ON destination.locationid = dolocationid
