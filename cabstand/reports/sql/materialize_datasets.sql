WITH sizes (dataset, trips) AS (
    SELECT 'monthly_trips', count(*) FROM reported GROUP BY month
    UNION ALL SELECT 'daily_revenue', count(*) FROM reported GROUP BY trip_date
    UNION ALL SELECT 'payment_type_monthly', count(*) FROM reported GROUP BY month, payment_method
    UNION ALL SELECT 'fare_distribution', count(*) FROM reported WHERE good_total GROUP BY bucket_order
    UNION ALL SELECT 'hourly_patterns', count(*) FROM reported GROUP BY pickup_hour, day_of_week
    UNION ALL (SELECT 'top_pickup_locations', count(*) FROM reported GROUP BY pulocationid ORDER BY 2 DESC LIMIT 30)
    UNION ALL (SELECT 'top_dropoff_locations', count(*) FROM reported GROUP BY dolocationid ORDER BY 2 DESC LIMIT 30)
    UNION ALL (SELECT 'top_routes', count(*) FROM reported GROUP BY pulocationid, dolocationid ORDER BY 2 DESC LIMIT 25)
    UNION ALL SELECT 'passenger_analysis', count(*) FROM reported WHERE good_passengers
              GROUP BY trunc(coalesce(passenger_count, 0))
    UNION ALL SELECT 'distance_vs_fare', count(*) FROM reported WHERE good_total AND good_distance
              GROUP BY round_even(trip_distance, 0)
)
SELECT dataset, count(trips) AS row_count, CAST(coalesce(sum(trips), 0) AS BIGINT) AS trip_total
FROM unnest([
    'monthly_trips', 'daily_revenue', 'payment_type_monthly', 'fare_distribution', 'hourly_patterns',
    'top_pickup_locations', 'top_dropoff_locations', 'top_routes', 'passenger_analysis', 'distance_vs_fare'
]) AS datasets (dataset)
LEFT JOIN sizes USING (dataset) GROUP BY ALL
