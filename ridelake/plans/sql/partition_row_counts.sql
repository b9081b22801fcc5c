SELECT CAST(tpep_pickup_datetime AS DATE) AS partition_date, count(*) AS total_rows
FROM yellow_trips GROUP BY 1 ORDER BY total_rows DESC, partition_date
