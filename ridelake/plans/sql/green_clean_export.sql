SELECT VendorID AS vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
  RatecodeID AS ratecode_id, PULocationID AS pulocation_id, DOLocationID AS dolocation_id, passenger_count,
  trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
  total_amount, payment_type, trip_type, congestion_surcharge,
  CAST(lpep_pickup_datetime AS DATE) AS lpep_pickup_date
FROM green_trips
WHERE CAST(lpep_pickup_datetime AS DATE) BETWEEN DATE '2020-10-01' AND DATE '2020-12-31'
  AND passenger_count > 0 AND trip_distance > 0
