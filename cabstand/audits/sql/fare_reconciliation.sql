SELECT month, vendorid, count(*) AS trip_count, count(*) FILTER (gap = 0) AS balanced_trips,
       count(*) FILTER (gap > 0) AS over_trips, count(*) FILTER (gap < 0) AS under_trips, sum(gap) / 100 AS net_gap
FROM (
    SELECT month, vendorid, total_c - list_sum(list_transform(
        [fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee],
        lambda charge: round_even(charge * 100, 0)
    )) AS gap
    FROM reported
)
GROUP BY ALL
