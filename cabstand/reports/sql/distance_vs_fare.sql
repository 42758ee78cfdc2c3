SELECT round_even(trip_distance, 0) AS distance_miles,
       round_even(sum(total_c) / count(*), 0) / 100 AS avg_fare,
       round_even(sum(tip_c) / count(*), 0) / 100 AS avg_tip,
       count(*) AS trip_count
FROM reported WHERE good_total AND good_distance GROUP BY ALL ORDER BY distance_miles
