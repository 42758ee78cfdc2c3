WITH events AS (
    SELECT unnest([pickup, dropoff]) AS instant, unnest([1, -1]) AS step FROM reported WHERE seconds > 0
),
levels AS (SELECT *, CAST(sum(step) OVER (ORDER BY instant) AS BIGINT) AS under_way FROM events)
SELECT CAST(instant AS DATE) AS trip_date, count(*) AS trips_started, max(under_way) AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels WHERE step = 1 GROUP BY ALL
