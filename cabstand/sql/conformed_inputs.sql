-- Views that every definition may use. Columns ending in _c hold whole hundredths.
WITH delivered AS NOT MATERIALIZED (
    SELECT 'trips_raw' AS source_table, 0 AS revision, * FROM trips_raw
    UNION ALL BY NAME SELECT 'trips_legacy' AS source_table, 0 AS revision, * FROM trips_legacy
    UNION ALL BY NAME SELECT 'trips_recent' AS source_table, 0 AS revision, * FROM trips_recent
    UNION ALL BY NAME SELECT 'trips_reissued' AS source_table, * FROM trips_reissued
),
declared AS NOT MATERIALIZED (
    SELECT source_table, revision, source_month,
           coalesce(vendorid, 0) AS vendorid,
           coalesce(date_trunc('second', tpep_pickup_datetime), TIMESTAMP '1970-01-01') AS tpep_pickup_datetime,
           coalesce(date_trunc('second', tpep_dropoff_datetime), TIMESTAMP '1970-01-01') AS tpep_dropoff_datetime,
           if(isfinite(passenger_count), passenger_count, NULL) AS passenger_count,
           if(isfinite(trip_distance), trip_distance, 0) AS trip_distance,
           if(isfinite(ratecodeid), ratecodeid, NULL) AS ratecodeid,
           store_and_fwd_flag,
           coalesce(pulocationid, 0) AS pulocationid,
           coalesce(dolocationid, 0) AS dolocationid,
           if(isfinite(payment_type), payment_type, NULL) AS payment_type,
           if(isfinite(fare_amount), fare_amount, 0) AS fare_amount,
           if(isfinite(extra), extra, 0) AS extra,
           if(isfinite(mta_tax), mta_tax, 0) AS mta_tax,
           if(isfinite(tip_amount), tip_amount, 0) AS tip_amount,
           if(isfinite(tolls_amount), tolls_amount, 0) AS tolls_amount,
           if(isfinite(improvement_surcharge), improvement_surcharge, 0) AS improvement_surcharge,
           if(isfinite(total_amount), total_amount, 0) AS total_amount,
           if(isfinite(congestion_surcharge), congestion_surcharge, NULL) AS congestion_surcharge,
           if(isfinite(airport_fee), airport_fee, NULL) AS airport_fee,
           delivered.tpep_dropoff_datetime IS NOT NULL AS has_dropoff
    FROM delivered
),
conformed AS NOT MATERIALIZED (
    SELECT *,
           tpep_pickup_datetime AS pickup,
           tpep_dropoff_datetime AS dropoff,
           CAST(year(pickup) * 100 + month(pickup) AS INT) AS pickup_month,
           CAST(date_trunc('month', pickup) AS DATE) AS month,
           CAST(pickup AS DATE) AS trip_date,
           CAST(hour(pickup) AS INT) AS pickup_hour,
           CAST(isodow(pickup) AS INT) AS day_of_week,
           date_diff('second', pickup, dropoff) AS seconds,
           CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
                             WHEN 4 THEN 'Dispute' ELSE 'Other' END AS payment_method,
           CAST(len(list_filter([0, 5, 10, 15, 20, 30, 50, 100], lambda edge: total_amount >= edge)) AS INT) AS bucket_order,
           ['0-5', '5-10', '10-15', '15-20', '20-30', '30-50', '50-100', '100+'][bucket_order] AS fare_bucket,
           total_amount > 0 AND total_amount < 500 AS good_total,
           trip_distance > 0 AND trip_distance < 50 AS good_distance,
           coalesce(passenger_count, 0) BETWEEN 0 AND 9 AS good_passengers,
           CAST(round_even(total_amount * 100, 0) AS BIGINT) AS total_c,
           CAST(round_even(tip_amount * 100, 0) AS BIGINT) AS tip_c,
           CAST(round_even(trip_distance * 100, 0) AS BIGINT) AS distance_c
    FROM declared
),
stored AS NOT MATERIALIZED (SELECT * FROM conformed WHERE source_table = 'trips_raw'),
reported AS NOT MATERIALIZED (SELECT * FROM stored WHERE year(pickup) BETWEEN 2019 AND 2023),
latest_reissues AS NOT MATERIALIZED (
    SELECT * FROM conformed WHERE source_table = 'trips_reissued'
    QUALIFY revision = max(revision) OVER (PARTITION BY source_month)
),
corrected AS NOT MATERIALIZED (
    SELECT * FROM stored WHERE source_month NOT IN (SELECT source_month FROM trips_reissued)
    UNION ALL SELECT * FROM latest_reissues
)
