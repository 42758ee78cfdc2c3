WITH calendar AS (
    SELECT CAST(unnest(generate_series(DATE '2019-01-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS trip_date
),
daily AS (SELECT trip_date, count(pickup) AS trip_count FROM calendar LEFT JOIN reported USING (trip_date) GROUP BY ALL),
expected AS (
    SELECT today.trip_date, today.trip_count, median(nearby.trip_count) AS expected_trips
    FROM daily AS today JOIN daily AS nearby ON abs(nearby.trip_date - today.trip_date) IN (7, 14, 21, 28) GROUP BY ALL
)
SELECT *, CASE WHEN trip_count = 0 THEN 'missing' WHEN 2 * trip_count < expected_trips THEN 'slump'
               WHEN trip_count > 2 * expected_trips THEN 'spike' END AS finding
FROM expected WHERE expected_trips > 0 AND finding IS NOT NULL
