SELECT 'yellow' AS service, count(*) AS rows,
  count(*) FILTER (WHERE tpep_dropoff_datetime <= tpep_pickup_datetime) AS dropoff_not_after_pickup,
  count(*) FILTER (WHERE epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) > 86400000000) AS longer_than_a_day,
  count(*) FILTER (WHERE year(tpep_pickup_datetime) NOT IN (2019, 2020)) AS pickup_outside_2019_2020,
  count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
  count(*) FILTER (WHERE trip_distance > 1000) AS over_1000_miles,
  count(*) FILTER (WHERE passenger_count = 0) AS no_passengers,
  count(*) FILTER (WHERE passenger_count > 6) AS over_6_passengers,
  count(*) FILTER (WHERE total_amount < 0) AS negative_total,
  count(*) FILTER (WHERE isnan(total_amount)) AS nan_total,
  count(*) FILTER (WHERE VendorID IS NULL) AS without_vendor
FROM yellow_trips
UNION ALL
SELECT 'green', count(*),
  count(*) FILTER (WHERE lpep_dropoff_datetime <= lpep_pickup_datetime),
  count(*) FILTER (WHERE epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime) > 86400000000),
  count(*) FILTER (WHERE year(lpep_pickup_datetime) NOT IN (2019, 2020)),
  count(*) FILTER (WHERE trip_distance = 0),
  count(*) FILTER (WHERE trip_distance > 1000),
  count(*) FILTER (WHERE passenger_count = 0),
  count(*) FILTER (WHERE passenger_count > 6),
  count(*) FILTER (WHERE total_amount < 0),
  count(*) FILTER (WHERE isnan(total_amount)),
  count(*) FILTER (WHERE VendorID IS NULL)
FROM green_trips
