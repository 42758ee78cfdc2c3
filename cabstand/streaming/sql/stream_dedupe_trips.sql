SELECT CAST(coalesce(strftime(tpep_pickup_datetime, '%Y%m'), '197001') AS INT) AS pickup_month, count(*) AS row_count,
       sum(if(isfinite(total_amount), round_even(total_amount * 100, 0), 0)) / 100 AS total_revenue
FROM (SELECT DISTINCT * EXCLUDE (source_month) FROM trips_raw) GROUP BY ALL
