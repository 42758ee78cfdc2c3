SELECT pulocationid, dolocationid, rush, len(sorted) AS trip_count,
       sorted[(trip_count + 1) // 2] AS p50_seconds, sorted[(9 * trip_count + 9) // 10] AS p90_seconds
FROM (
    SELECT pulocationid, dolocationid, day_of_week <= 5 AND pickup_hour IN (7, 8, 9, 16, 17, 18, 19) AS rush,
           list_sort(list(seconds)) AS sorted
    FROM reported WHERE seconds > 0 GROUP BY ALL
)
