SELECT CAST(grouping(y, b, m) AS INT) AS rolled_up,
       coalesce(y, 'ALL') AS pickup_year, coalesce(b, 'ALL') AS borough, coalesce(m, 'ALL') AS payment_method,
       count(*) AS trip_count, sum(total_c) / 100 AS total_revenue,
       round_even(sum(total_c) / count(*), 0) / 100 AS avg_fare
FROM (
    SELECT CAST(year(pickup) AS VARCHAR) AS y, coalesce(borough, '') AS b, payment_method AS m, total_c
    FROM reported LEFT JOIN taxi_zones ON locationid = pulocationid
)
GROUP BY CUBE (y, b, m) HAVING count(*) > 0
