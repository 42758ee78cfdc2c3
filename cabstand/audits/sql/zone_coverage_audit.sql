WITH ends AS (
    SELECT source_month, unnest([pulocationid, dolocationid]) AS locationid, unnest([true, false]) AS is_pickup
    FROM conformed WHERE source_table != 'trips_reissued'
)
SELECT locationid, count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs,
       min(source_month) AS first_source_month, max(source_month) AS last_source_month,
       CASE WHEN count(taxi_zones.locationid) = 0 THEN 'unlisted' WHEN count(is_pickup) = 0 THEN 'unused' ELSE 'ok' END AS finding
FROM ends FULL JOIN taxi_zones USING (locationid) GROUP BY 1
