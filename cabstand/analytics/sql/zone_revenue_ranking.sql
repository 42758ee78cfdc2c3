SELECT pulocationid, trip_count, revenue_c / 100 AS total_revenue,
       CAST(row_number() OVER by_revenue AS INT) AS revenue_place,
       CAST(row_number() OVER (ORDER BY trip_count DESC, pulocationid) AS INT) AS volume_place,
       sum(revenue_c) OVER by_revenue / nullif(sum(revenue_c) OVER (), 0) AS cumulative_share
FROM (SELECT pulocationid, count(*) AS trip_count, sum(total_c) AS revenue_c FROM reported GROUP BY ALL)
WINDOW by_revenue AS (ORDER BY revenue_c DESC, pulocationid)
