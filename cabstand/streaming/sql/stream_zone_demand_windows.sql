SELECT window_start, pulocationid, count(*) AS trip_count, sum(total_c) / 100 AS total_revenue
FROM (
    SELECT time_bucket(INTERVAL 30 MINUTE, pickup) - unnest([INTERVAL 0 MINUTE, INTERVAL 30 MINUTE]) AS window_start,
           pulocationid, total_c
    FROM reported
)
GROUP BY ALL
