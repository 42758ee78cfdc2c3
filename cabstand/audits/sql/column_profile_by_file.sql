SELECT source_month, column_name, count(*) AS row_count, count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (NOT isfinite(value)) AS non_finite_count,
       min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value,
       avg(value) FILTER (isfinite(value)) AS mean_value
FROM (SELECT * FROM delivered WHERE source_table != 'trips_reissued')
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    passenger_count, trip_distance, ratecodeid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, airport_fee
))
GROUP BY ALL
