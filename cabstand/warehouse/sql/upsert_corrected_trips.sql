WITH keyed AS (SELECT *, (vendorid, pickup, dropoff, pulocationid, dolocationid) AS trip FROM conformed),
old AS (SELECT * FROM keyed WHERE source_table = 'trips_raw'),
new AS (
    SELECT * FROM keyed WHERE source_table = 'trips_reissued'
    QUALIFY rank() OVER (PARTITION BY trip ORDER BY source_month DESC, revision DESC) = 1
),
merged AS (
    SELECT pickup_month, total_c, 'kept' AS outcome FROM old ANTI JOIN new USING (trip)
    UNION ALL SELECT pickup_month, total_c, 'updated' FROM new SEMI JOIN old USING (trip)
    UNION ALL SELECT pickup_month, total_c, 'inserted' FROM new ANTI JOIN old USING (trip)
)
SELECT pickup_month, count(*) FILTER (outcome = 'kept') AS kept_rows, count(*) FILTER (outcome = 'updated') AS updated_rows,
       count(*) FILTER (outcome = 'inserted') AS inserted_rows, sum(total_c) / 100 AS total_revenue
FROM merged GROUP BY ALL
