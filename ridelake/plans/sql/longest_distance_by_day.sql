SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, max(trip_distance) AS max_trip_distance
FROM green_trips
WHERE CAST(lpep_pickup_datetime AS DATE) BETWEEN DATE '2019-09-01' AND DATE '2019-09-30'
GROUP BY 1
ORDER BY max_trip_distance DESC, pickup_date
