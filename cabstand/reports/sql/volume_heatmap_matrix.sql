SELECT pickup_hour,
       nullif(count(*) FILTER (day_of_week = 1), 0) AS mon,
       nullif(count(*) FILTER (day_of_week = 2), 0) AS tue,
       nullif(count(*) FILTER (day_of_week = 3), 0) AS wed,
       nullif(count(*) FILTER (day_of_week = 4), 0) AS thu,
       nullif(count(*) FILTER (day_of_week = 5), 0) AS fri,
       nullif(count(*) FILTER (day_of_week = 6), 0) AS sat,
       nullif(count(*) FILTER (day_of_week = 7), 0) AS sun
FROM reported GROUP BY ALL
