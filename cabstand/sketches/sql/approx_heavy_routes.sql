SELECT pickup_year, pulocationid, dolocationid,
       CAST(sum(approx_trips) OVER (PARTITION BY pickup_year) AS BIGINT) AS year_trips, approx_trips
FROM (SELECT CAST(year(pickup) AS INT) AS pickup_year, pulocationid, dolocationid, count(*) AS approx_trips FROM reported GROUP BY ALL)
QUALIFY 500 * approx_trips >= year_trips
