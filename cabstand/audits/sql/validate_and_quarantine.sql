WITH checked AS (
    SELECT source_month,
           [vendorid, trip_distance, pulocationid, dolocationid, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
            improvement_surcharge, total_amount] AS required,
           required || [passenger_count, ratecodeid, payment_type, congestion_surcharge, airport_fee] AS numbers,
           [year(tpep_pickup_datetime), year(tpep_dropoff_datetime)] AS years
    FROM trips_raw
)
SELECT source_month,
       CASE WHEN len(list_filter(numbers, lambda n: NOT isfinite(n))) > 0 THEN 'non_finite'
            WHEN len(list_filter(years, lambda y: y BETWEEN 1970 AND 2105)) < 2 THEN 'bad_time'
            WHEN list_count(required) < len(required) THEN 'missing_required'
            ELSE 'accepted' END AS verdict,
       count(*) AS row_count
FROM checked GROUP BY ALL
