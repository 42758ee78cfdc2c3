SELECT source_month, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, total_amount
FROM stored WHERE pickup >= TIMESTAMP '2021-11-15 06:00:00' AND pickup < TIMESTAMP '2022-03-01'
