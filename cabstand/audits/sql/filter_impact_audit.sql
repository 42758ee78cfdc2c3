SELECT month, count(*) AS trip_count, count(*) FILTER (NOT good_total) AS bad_total,
       count(*) FILTER (NOT good_distance) AS bad_distance, count(*) FILTER (NOT good_passengers) AS bad_passengers,
       count(*) FILTER (good_total AND good_distance AND good_passengers) AS plausible_trips,
       sum(if(good_total AND good_distance AND good_passengers, 0, total_c)) / 100 AS excluded_revenue
FROM reported GROUP BY ALL
