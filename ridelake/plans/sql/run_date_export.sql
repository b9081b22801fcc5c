SELECT * FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2019-03-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2019-04-01 00:00:00'
