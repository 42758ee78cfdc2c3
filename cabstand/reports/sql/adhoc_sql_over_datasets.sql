SELECT pulocationid, coalesce(zone_name, '') AS zone_name, count(*) AS trip_count,
       count(*) FILTER (payment_type = 2) AS paid_trips,
       count(*) FILTER (payment_type = 2) / count(*) AS paid_share
FROM reported LEFT JOIN taxi_zones ON locationid = pulocationid
GROUP BY ALL ORDER BY trip_count DESC, pulocationid LIMIT 30
