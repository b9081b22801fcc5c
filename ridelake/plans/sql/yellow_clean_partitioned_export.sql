SELECT *, CAST(tpep_pickup_datetime AS DATE) AS tpep_pickup_date FROM yellow_trips WHERE passenger_count > 0
