SELECT 'rerun' AS stage, 'trips' AS table_name, count(*) AS total_rows, min(pickup) AS earliest_trip, max(pickup) AS latest_trip
FROM stored
UNION ALL SELECT 'rerun', 'taxi_zones', count(*), NULL, NULL FROM taxi_zones
UNION ALL SELECT 'empty', unnest(['trips', 'taxi_zones']), 0, NULL, NULL
