SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, pickup, pulocationid, dolocationid, trip_distance) AS INT) AS place,
       total_amount, tpep_pickup_datetime, pulocationid, dolocationid, trip_distance
FROM reported QUALIFY place <= 100000
