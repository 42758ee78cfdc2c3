WITH sent AS (SELECT source_month, row(*COLUMNS(* EXCLUDE source_month)) AS trip FROM trips_raw),
numbered AS (
    SELECT source_month, min(source_month) OVER (PARTITION BY trip) AS first_month,
           row_number() OVER (PARTITION BY trip ORDER BY source_month) AS copy
    FROM sent
)
SELECT source_month, count(*) AS rows_in, count(*) FILTER (copy = 1) AS rows_kept,
       count(*) FILTER (source_month > first_month) AS resent_rows,
       count(*) FILTER (source_month = first_month AND copy > 1) AS repeats_in_file
FROM numbered GROUP BY ALL
