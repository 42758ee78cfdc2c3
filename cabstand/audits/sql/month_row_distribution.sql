WITH busiest AS (
    SELECT pickup_month, pulocationid AS busiest_zone, count(*) AS busiest_zone_rows FROM stored GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY pickup_month ORDER BY count(*) DESC, pulocationid) = 1
),
months AS (
    SELECT pickup_month, count(*) AS row_count, count(DISTINCT source_month) AS source_files,
           count(*) / sum(count(*)) OVER () AS row_share, count(*) / avg(count(*)) OVER () AS size_to_mean
    FROM stored GROUP BY 1
)
SELECT * FROM months JOIN busiest USING (pickup_month)
