WITH RECURSIVE shares AS (
    SELECT pulocationid, dolocationid, count(*) / sum(count(*)) OVER (PARTITION BY dolocationid) AS share
    FROM reported
    WHERE pulocationid != dolocationid
      AND pulocationid IN (SELECT locationid FROM taxi_zones) AND dolocationid IN (SELECT locationid FROM taxi_zones)
    GROUP BY 1, 2
),
links AS (SELECT pulocationid AS locationid, first(dolocationid ORDER BY share DESC, dolocationid) AS linked_to FROM shares GROUP BY 1),
neighbours (here, there) AS (SELECT locationid, linked_to FROM links UNION SELECT linked_to, locationid FROM links),
reached (locationid, member) AS (
    SELECT locationid, locationid FROM taxi_zones
    UNION SELECT locationid, there FROM reached JOIN neighbours ON here = member
)
SELECT locationid, linked_to, min(member) AS catchment, count(*) AS catchment_zones
FROM reached LEFT JOIN links USING (locationid) GROUP BY ALL
