WITH trips AS (
    SELECT 'green' AS service_type, lpep_pickup_datetime AS picked_up, PULocationID AS pu, DOLocationID AS dropped, fare_amount, tip_amount FROM green_trips
    UNION ALL
    SELECT 'yellow', tpep_pickup_datetime, PULocationID, DOLocationID, fare_amount, tip_amount FROM yellow_trips
), ends AS (
    SELECT t.*, a.LocationID AS airport_location_id, a.Zone AS airport_zone, CASE WHEN t.pu = a.LocationID THEN 'from_airport' ELSE 'to_airport' END AS direction
    FROM trips t
    JOIN taxi_zones a ON a.service_zone = 'Airports' AND a.LocationID IN (t.pu, t.dropped)
    JOIN taxi_zones c ON c.service_zone <> 'Airports' AND c.Borough <> 'Unknown' AND c.LocationID = CASE WHEN t.pu = a.LocationID THEN t.dropped ELSE t.pu END
)
SELECT service_type, date_trunc('month', picked_up)::date AS trip_month, airport_location_id, airport_zone, direction,
       count(*) AS trips, sum(fare_amount) AS total_fare, sum(tip_amount) AS total_tip
FROM ends GROUP BY ALL
