SELECT pickup_hour, CAST(sum(trips) AS BIGINT) AS trip_count,
       sum(revenue_c) / sum(trips) / 100 AS weighted_fare,
       avg(round_even(revenue_c / trips, 0)) / 100 AS chart_fare
FROM (SELECT pickup_hour, day_of_week, count(*) AS trips, sum(total_c) AS revenue_c FROM reported GROUP BY ALL)
GROUP BY ALL
