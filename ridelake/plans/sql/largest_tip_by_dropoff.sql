SELECT pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, max(t.tip_amount) AS max_tip
FROM green_trips t
JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
WHERE CAST(t.lpep_pickup_datetime AS DATE) BETWEEN DATE '2019-09-01' AND DATE '2019-09-30'
  AND pz.Zone = (SELECT Zone FROM taxi_zones WHERE LocationID = 74)
GROUP BY 1, 2
ORDER BY max_tip DESC
