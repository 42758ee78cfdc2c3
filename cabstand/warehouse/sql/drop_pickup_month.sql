SELECT source_month, pickup_month, count(*) AS row_count, sum(total_c) / 100 AS total_revenue
FROM stored WHERE pickup_month != 202301 GROUP BY ALL
