SELECT * FROM fhv_trips
WHERE pickup_datetime >= TIMESTAMP '2019-10-01 00:00:00' AND pickup_datetime < TIMESTAMP '2019-11-01 00:00:00'
