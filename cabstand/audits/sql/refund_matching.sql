WITH matched AS (
    SELECT month, vendorid, pickup, dropoff, has_dropoff, pulocationid, dolocationid, total_c FROM reported WHERE total_amount > 0
    INTERSECT ALL
    SELECT month, vendorid, pickup, dropoff, has_dropoff, pulocationid, dolocationid, -total_c FROM reported WHERE total_amount < 0
)
SELECT month, trip_count, refund_rows, coalesce(pairs, 0) AS matched_pairs, refund_rows - matched_pairs AS unmatched_refunds,
       coalesce(cancelled_c, 0) / 100 AS cancelled_amount, trip_count - refund_rows - matched_pairs AS net_trips
FROM (SELECT month, count(*) AS trip_count, count(*) FILTER (total_amount < 0) AS refund_rows FROM reported GROUP BY ALL)
LEFT JOIN (SELECT month, count(*) AS pairs, sum(total_c) AS cancelled_c FROM matched GROUP BY ALL) USING (month)
