SELECT 'monthly_trip_count' AS chart, CAST(month AS VARCHAR) AS x, '' AS series, CAST(count(*) AS DOUBLE) AS y
FROM reported GROUP BY month
UNION ALL
SELECT 'monthly_revenue_trend', CAST(month AS VARCHAR), '', sum(total_c) / 100 FROM reported GROUP BY month
UNION ALL
SELECT 'daily_trip_count', CAST(trip_date AS VARCHAR), '', count(*) FROM reported GROUP BY trip_date
UNION ALL
SELECT 'payment_methods_over_time', CAST(month AS VARCHAR), payment_method, count(*)
FROM reported GROUP BY month, payment_method
