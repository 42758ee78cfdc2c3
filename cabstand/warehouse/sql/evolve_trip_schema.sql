SELECT source_month, count(*) AS row_count, count(fee_c) AS fee_rows, sum(fee_c) / 100 AS fee_total
FROM (
    SELECT source_month, if(isfinite(district_fee), round_even(district_fee * 100, 0), NULL) AS fee_c
    FROM delivered WHERE source_table IN ('trips_raw', 'trips_recent')
)
GROUP BY ALL
