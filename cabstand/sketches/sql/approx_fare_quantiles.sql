SELECT span, len(sorted) AS trip_count, sorted[(trip_count + 1) // 2] AS p50,
       sorted[(9 * trip_count + 9) // 10] AS p90, sorted[(99 * trip_count + 99) // 100] AS p99
FROM (
    SELECT span, list_sort(list(total_amount)) AS sorted
    FROM (SELECT unnest([strftime(month, '%Y-%m'), 'ALL']) AS span, total_amount FROM reported WHERE good_total) GROUP BY ALL
)
