WITH ends AS (
    SELECT pulocationid AS locationid, pickup_hour AS hour_of_day, -1 AS flow FROM reported WHERE has_dropoff
    UNION ALL SELECT dolocationid, CAST(hour(dropoff) AS INT), 1 FROM reported WHERE has_dropoff
)
SELECT locationid, hour_of_day, count(*) FILTER (flow < 0) AS pickups, count(*) FILTER (flow > 0) AS arrivals,
       CAST(sum(flow) AS BIGINT) AS net_flow,
       CAST(sum(sum(flow)) OVER (PARTITION BY locationid ORDER BY hour_of_day) AS BIGINT) AS running_net
FROM ends GROUP BY 1, 2
