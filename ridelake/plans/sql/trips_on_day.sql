SELECT count(*) AS started,
       count(*) FILTER (WHERE CAST(lpep_dropoff_datetime AS DATE) = DATE '2019-09-18') AS started_and_ended
FROM green_trips
WHERE CAST(lpep_pickup_datetime AS DATE) = DATE '2019-09-18'
