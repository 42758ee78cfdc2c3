WITH gaps AS (
    SELECT pulocationid, pickup, date_diff('second', lag(pickup) OVER (PARTITION BY pulocationid ORDER BY pickup), pickup) AS gap
    FROM reported
)
SELECT pulocationid, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS trip_count
FROM (SELECT *, count(*) FILTER (gap > 900) OVER (PARTITION BY pulocationid ORDER BY pickup) AS spell FROM gaps)
GROUP BY pulocationid, spell
