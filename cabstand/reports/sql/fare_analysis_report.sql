SELECT 'fare_amount_distribution' AS chart, fare_bucket AS x, CAST(count(*) AS DOUBLE) AS y
FROM reported WHERE good_total GROUP BY fare_bucket
UNION ALL
SELECT 'tip_pct_by_fare_bucket', fare_bucket, round_even(round(1000 * avg(tip_amount / nullif(fare_amount, 0)), 8), 0) / 10
FROM reported WHERE good_total GROUP BY fare_bucket
UNION ALL
SELECT 'avg_fare_by_hour', CAST(pickup_hour AS VARCHAR), avg(mean_c) / 100
FROM (SELECT pickup_hour, day_of_week, round_even(sum(total_c) / count(*), 0) AS mean_c FROM reported GROUP BY ALL)
GROUP BY pickup_hour
UNION ALL
SELECT 'avg_fare_over_time', CAST(month AS VARCHAR), round_even(sum(total_c) / count(*), 0) / 100
FROM reported GROUP BY month
