WITH sides AS (
    SELECT * EXCLUDE (source_table, revision, has_dropoff) FROM (
        SELECT true AS in_file, * FROM corrected
        UNION ALL SELECT true, * FROM conformed WHERE source_table = 'trips_recent'
        UNION ALL SELECT false, * FROM stored
    )
),
copies AS (SELECT * EXCLUDE (in_file), count_if(in_file) AS offered, count_if(NOT in_file) AS held FROM sides GROUP BY ALL)
SELECT source_month, CAST(sum(offered) AS BIGINT) AS file_rows, CAST(sum(held) AS BIGINT) AS stored_rows,
       sum((offered - held) * total_c) / 100 AS revenue_gap,
       CASE WHEN stored_rows = 0 THEN 'not_loaded' WHEN file_rows = 0 THEN 'no_file'
            WHEN bool_and(offered = held) THEN 'ok' ELSE 'differs' END AS finding
FROM copies GROUP BY source_month
