SELECT upper(trim(dispatching_base_num)) AS base_num, CAST(date_trunc('month', pickup_datetime) AS DATE) AS trip_month,
  count(*) AS trips, count(*) FILTER (WHERE PUlocationID IS NULL) AS trips_without_pickup_zone
FROM fhv_trips GROUP BY 1, 2
