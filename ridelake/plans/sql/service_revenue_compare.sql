WITH g AS (
  SELECT date_trunc('hour', lpep_pickup_datetime) AS hour, PULocationID AS revenue_zone,
         sum(total_amount) AS amount, count(*) AS number_records
  FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2
), y AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, PULocationID AS revenue_zone,
         sum(total_amount) AS amount, count(*) AS number_records
  FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2
), j AS (
  SELECT coalesce(g.hour, y.hour) AS hour, coalesce(g.revenue_zone, y.revenue_zone) AS revenue_zone,
         g.amount AS green_amount, g.number_records AS green_number_records,
         y.amount AS yellow_amount, y.number_records AS yellow_number_records
  FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.revenue_zone = y.revenue_zone
)
SELECT j.hour, j.green_amount, j.green_number_records, j.yellow_amount, j.yellow_number_records,
       z.Borough, z.Zone, z.service_zone
FROM j JOIN taxi_zones z ON j.revenue_zone = z.LocationID
