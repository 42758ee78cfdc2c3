WITH monthly AS (SELECT pulocationid, month, count(*) AS trip_count FROM reported GROUP BY ALL)
SELECT now.*,
       if(now.month >= DATE '2019-02-01', coalesce(last_month.trip_count, 0), NULL) AS prior_month_trips,
       if(now.month >= DATE '2020-01-01', coalesce(last_year.trip_count, 0), NULL) AS prior_year_trips,
       (now.trip_count - prior_month_trips) / nullif(prior_month_trips, 0) AS month_growth,
       (now.trip_count - prior_year_trips) / nullif(prior_year_trips, 0) AS year_growth
FROM monthly AS now
LEFT JOIN monthly AS last_month ON last_month.pulocationid = now.pulocationid AND last_month.month + INTERVAL 1 MONTH = now.month
LEFT JOIN monthly AS last_year ON last_year.pulocationid = now.pulocationid AND last_year.month + INTERVAL 1 YEAR = now.month
