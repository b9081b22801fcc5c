SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
       max((epoch_us(dropOff_datetime) - epoch_us(pickup_datetime)) / 3600000000.0) AS longest_trip_duration_h
FROM fhv_trips
WHERE dropOff_datetime IS NOT NULL
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 5
