SELECT CAST(date_trunc('week', trip_date) AS DATE) AS week_start,
       max(trips) AS peak_daily_trips, avg(revenue_c) / 100 AS avg_daily_revenue
FROM (SELECT trip_date, count(*) AS trips, sum(total_c) AS revenue_c FROM reported GROUP BY ALL)
GROUP BY ALL ORDER BY peak_daily_trips DESC, week_start LIMIT 100
