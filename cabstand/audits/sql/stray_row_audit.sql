SELECT source_month, count(*) AS row_count, count(*) FILTER (late = 0) AS in_month_rows,
       count(*) FILTER (late > 0) AS late_rows, count(*) FILTER (late < 0) AS early_rows,
       count(*) FILTER (late IS NULL) AS undated_rows, count(DISTINCT late) FILTER (late != 0) AS months_touched,
       CAST(greatest(max(late), 0) AS INT) AS max_months_late
FROM (
    SELECT source_month, date_diff('month', tpep_pickup_datetime, make_date(source_month // 100, source_month % 100, 1)) AS late
    FROM delivered WHERE source_table != 'trips_reissued'
)
GROUP BY ALL
