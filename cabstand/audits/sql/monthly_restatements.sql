SELECT month, source_month, count(*) AS trips_added,
       CAST(sum(count(*)) OVER so_far AS BIGINT) AS trip_count,
       sum(sum(total_c)) OVER so_far / 100 AS total_revenue,
       sum(count(*)) OVER so_far / sum(count(*)) OVER (PARTITION BY month) AS completeness
FROM reported GROUP BY month, source_month
WINDOW so_far AS (PARTITION BY month ORDER BY source_month)
