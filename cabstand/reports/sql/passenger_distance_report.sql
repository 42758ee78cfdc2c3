WITH parties AS (
    SELECT CAST(trunc(coalesce(passenger_count, 0)) AS INT) AS x, CAST(count(*) AS DOUBLE) AS trip_count,
           round_even(sum(distance_c) / count(*), 0) / 100 AS avg_distance,
           round_even(sum(total_c) / count(*), 0) / 100 AS avg_fare,
           round_even(sum(tip_c) / count(*), 0) / 100 AS avg_tip
    FROM reported WHERE good_passengers GROUP BY ALL
)
SELECT 'trips_by_passengers' AS chart, x, '' AS series, trip_count AS y FROM parties
UNION ALL
SELECT 'passenger_summary', x, series, y FROM parties UNPIVOT (y FOR series IN (trip_count, avg_distance, avg_fare, avg_tip))
UNION ALL (
    SELECT 'fare_vs_distance', CAST(round_even(trip_distance, 0) AS INT) AS x, '',
           round_even(sum(total_c) / count(*), 0) / 100 AS y
    FROM reported WHERE good_total AND good_distance GROUP BY x ORDER BY y DESC, x LIMIT 50
)
UNION ALL
SELECT 'volume_heatmap', pickup_hour, CAST(day_of_week AS VARCHAR), count(*) FROM reported GROUP BY pickup_hour, day_of_week
