WITH records AS (
    SELECT edition, line_id, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: if(regexp_full_match(field, '"(?:[^"]|"")*"'), replace(field[2:-2], '""', '"'), field)
    ) AS fields
    FROM zone_csv_lines WHERE line_text != ''
),
headed AS (
    SELECT *, list_transform(first_value(fields) OVER in_file, lambda name: lower(name)) AS header FROM records
    WINDOW in_file AS (PARTITION BY edition ORDER BY line_id) QUALIFY row_number() OVER in_file > 1
),
editions AS (SELECT edition, row_number() OVER (ORDER BY edition) AS step FROM (SELECT DISTINCT edition FROM zone_csv_lines)),
listed AS (
    SELECT step, TRY_CAST(fields[list_position(header, 'locationid')] AS BIGINT) AS locationid,
           coalesce(fields[list_position(header, 'borough')], '') AS borough,
           coalesce(fields[list_position(header, 'zone')], '') AS zone_name
    FROM headed JOIN editions USING (edition)
    WHERE len(fields) = len(header) AND regexp_full_match(fields[list_position(header, 'locationid')], '[0-9]{1,18}')
    QUALIFY line_id = max(line_id) OVER (PARTITION BY step, locationid)
    UNION ALL SELECT 0, locationid, coalesce(borough, ''), coalesce(zone_name, '') FROM taxi_zones
),
changes AS (
    SELECT step, locationid,
           CASE WHEN old.borough IS NULL THEN 'added' WHEN new.borough IS NULL THEN 'removed'
                WHEN old.borough != new.borough THEN 'moved' WHEN old.zone_name != new.zone_name THEN 'renamed' END AS change_type
    FROM listed AS new FULL JOIN (SELECT * REPLACE (step + 1 AS step) FROM listed) AS old USING (step, locationid)
),
touched AS (SELECT unnest(list_distinct([pulocationid, dolocationid])) AS locationid FROM stored)
SELECT edition, locationid, change_type, count(touched.locationid) AS trips_affected
FROM changes JOIN editions USING (step) LEFT JOIN touched USING (locationid)
WHERE change_type IS NOT NULL GROUP BY ALL
