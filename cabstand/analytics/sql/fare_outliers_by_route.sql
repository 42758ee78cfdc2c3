WITH paid AS (SELECT * FROM reported WHERE total_amount > 0),
quartiles AS (
    SELECT pulocationid, dolocationid, count(*) AS route_trips,
           list_sort(list(total_c))[(count(*) + 3) // 4] AS q1, list_sort(list(total_c))[(3 * count(*) + 3) // 4] AS q3
    FROM paid GROUP BY 1, 2 HAVING count(*) >= 8
)
SELECT tpep_pickup_datetime, pulocationid, dolocationid, total_amount, route_trips, (q3 + 3 * (q3 - q1)) / 100 AS fence
FROM paid JOIN quartiles USING (pulocationid, dolocationid) WHERE total_c > q3 + 3 * (q3 - q1)
