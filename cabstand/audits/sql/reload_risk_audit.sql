WITH strays AS (SELECT * FROM stored WHERE pickup_month != source_month),
lost AS (SELECT pickup_month AS source_month, count(*) AS n, sum(total_c) AS cents FROM strays GROUP BY 1),
doubled AS (SELECT source_month, count(*) AS n, sum(total_c) AS cents FROM strays GROUP BY 1)
SELECT source_month, coalesce(lost.n, 0) AS rows_lost, coalesce(doubled.n, 0) AS rows_doubled,
       (coalesce(doubled.cents, 0) - coalesce(lost.cents, 0)) / 100 AS revenue_change
FROM (SELECT DISTINCT source_month FROM stored) LEFT JOIN lost USING (source_month) LEFT JOIN doubled USING (source_month)
