WITH members AS (
    SELECT source_month,
           unnest(['payment_method', 'passengers', 'bucket_order', 'pickup_hour', 'pulocationid']) AS dimension,
           unnest([payment_method, CAST(if(good_passengers, CAST(trunc(coalesce(passenger_count, 0)) AS HUGEINT), -1) AS TEXT),
                   CAST(if(good_total, bucket_order, -1) AS TEXT), CAST(pickup_hour AS TEXT), CAST(pulocationid AS TEXT)]) AS member
    FROM conformed WHERE source_table != 'trips_reissued'
),
shares AS (
    SELECT *, count(*) / sum(count(*)) OVER (PARTITION BY source_month, dimension) AS share,
           dense_rank() OVER (ORDER BY source_month) AS file_number
    FROM members GROUP BY source_month, dimension, member
)
SELECT this.source_month, this.dimension, count(*) AS members,
       if(max(this.file_number) > 1, 1 - sum(least(this.share, coalesce(earlier.share, 0))), NULL) AS shift
FROM shares AS this
LEFT JOIN shares AS earlier
  ON (earlier.dimension, earlier.member, earlier.file_number + 1) = (this.dimension, this.member, this.file_number)
GROUP BY this.source_month, this.dimension
