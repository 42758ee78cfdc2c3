SELECT fare_bucket, bucket_order, count(*) AS trip_count,
       round_even(round(1000 * avg(tip_amount / nullif(fare_amount, 0)), 8), 0) / 10 AS avg_tip_pct
FROM reported WHERE good_total GROUP BY ALL ORDER BY bucket_order
