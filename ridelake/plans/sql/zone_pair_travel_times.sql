WITH trips AS (
    SELECT PULocationID AS pu, DOLocationID AS dropped, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM yellow_trips
    UNION ALL SELECT PULocationID, DOLocationID, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
    UNION ALL SELECT PUlocationID, DOlocationID, pickup_datetime, dropOff_datetime FROM fhv_trips
    UNION ALL SELECT PULocationID, DOLocationID, pickup_datetime, dropoff_datetime FROM hvfhv_trips
), timed AS (
    SELECT pu, dropped, epoch_us(b - a) / 1e6 / 60 AS minutes FROM trips WHERE b > a
), sorted AS (
    SELECT pu, dropped, list_sort(list(minutes)) AS m FROM timed GROUP BY pu, dropped
)
SELECT pu AS pu_location_id, dropped AS do_location_id, p.Zone AS pickup_zone, d.Zone AS dropoff_zone, len(m) AS trips,
       m[len(m) // 2 + 1] AS median_minutes, m[(len(m) * 9 + 9) // 10] AS p90_minutes
FROM sorted
JOIN taxi_zones p ON p.LocationID = pu AND p.Borough <> 'Unknown'
JOIN taxi_zones d ON d.LocationID = dropped AND d.Borough <> 'Unknown'
