WITH versions AS (
    SELECT source_month, revision, lag(revision, 1, 0) OVER (PARTITION BY source_month ORDER BY revision) AS previous
    FROM (SELECT DISTINCT source_month, revision FROM trips_reissued)
),
sent AS (
    SELECT source_month, revision AS sent_in, row(*COLUMNS(* EXCLUDE (source_table, source_month, revision))) AS trip,
           if(isfinite(total_amount), round_even(total_amount * 100, 0), 0) AS total_c
    FROM delivered WHERE source_table IN ('trips_raw', 'trips_reissued')
),
compared AS (
    SELECT source_month, revision, trip, total_c,
           count(*) FILTER (sent_in = previous) AS old, count(*) FILTER (sent_in = revision) AS new
    FROM versions JOIN sent USING (source_month) GROUP BY ALL
)
SELECT source_month, revision, CAST(sum(least(old, new)) AS BIGINT) AS unchanged_rows,
       CAST(sum(new - least(old, new)) AS BIGINT) AS added_rows, CAST(sum(old - least(old, new)) AS BIGINT) AS removed_rows,
       sum((new - old) * total_c) / 100 AS revenue_change
FROM compared GROUP BY ALL
