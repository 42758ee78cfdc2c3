SELECT month, payment_method, count(*) AS trip_count, sum(total_c) / 100 AS total_revenue
FROM reported GROUP BY ALL ORDER BY month, payment_method
