SELECT trip_date, count(*) AS trip_count, sum(total_c) / 100 AS total_revenue, sum(tip_c) / 100 AS total_tips
FROM reported GROUP BY ALL ORDER BY trip_date
