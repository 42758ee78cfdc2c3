WITH judged AS (
    SELECT *, CAST(coalesce(strftime(tpep_pickup_datetime, '%Y%m'), '197001') AS INT) AS pickup_month,
           (list_bool_and([coalesce(isfinite(value), false) FOR value IN [
                vendorid, pulocationid, dolocationid, trip_distance, fare_amount, extra, mta_tax, tip_amount,
                tolls_amount, improvement_surcharge, total_amount]])
            AND list_bool_and([coalesce(isfinite(value), true) FOR value IN [
                passenger_count, ratecodeid, payment_type, congestion_surcharge, airport_fee]])
            AND year(tpep_pickup_datetime) BETWEEN 1970 AND 2105
            AND year(tpep_dropoff_datetime) BETWEEN 1970 AND 2105) IS TRUE AS accepted
    FROM trips_reissued
),
accepted AS (
    SELECT * REPLACE (date_trunc('second', tpep_pickup_datetime) AS tpep_pickup_datetime,
                      date_trunc('second', tpep_dropoff_datetime) AS tpep_dropoff_datetime)
    FROM judged WHERE accepted
),
merged AS (
    SELECT * FROM stored
    ANTI JOIN accepted USING (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid)
    UNION ALL BY NAME SELECT * FROM accepted QUALIFY rank() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
        ORDER BY source_month DESC, revision DESC) = 1
),
single AS (
    SELECT pickup_month, total_amount, min(source_month) AS source_month FROM merged
    GROUP BY pickup_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
             ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax,
             tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee
)
SELECT pickup_month,
       (SELECT count(*) FROM stored WHERE pickup_month = single.pickup_month) AS rows_before,
       (SELECT count(*) FROM judged WHERE pickup_month = single.pickup_month AND NOT accepted) AS quarantined_rows,
       count(*) AS row_count, count(DISTINCT source_month) AS source_files,
       count(*) / sum(count(*)) OVER () AS row_share, sum(round_even(total_amount * 100, 0)) / 100 AS total_revenue
FROM single GROUP BY pickup_month
