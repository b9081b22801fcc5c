SELECT date_trunc('hour', lpep_pickup_datetime) AS hour, PULocationID AS revenue_zone,
       sum(total_amount) AS amount, count(*) AS number_records
FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00'
GROUP BY 1, 2
