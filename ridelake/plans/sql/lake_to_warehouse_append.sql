SELECT 'yellow' AS service_type, VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance,
       RatecodeID AS ratecode_id, store_and_fwd_flag, PULocationID AS pu_location_id, DOLocationID AS do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, NULL AS ehail_fee, NULL AS trip_type,
       NULL AS hvfhs_license_num, NULL AS dispatching_base_num, NULL AS affiliated_base_number, NULL AS sr_flag
FROM yellow_trips
UNION ALL
SELECT 'green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, ehail_fee, trip_type, NULL, NULL, NULL, NULL
FROM green_trips
UNION ALL
SELECT 'fhv', NULL, pickup_datetime, dropOff_datetime, NULL, NULL, NULL, NULL, PUlocationID, DOlocationID, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, dispatching_base_num, Affiliated_base_number, CAST(SR_Flag AS varchar)
FROM fhv_trips
UNION ALL
SELECT 'hvfhv', NULL, pickup_datetime, dropoff_datetime, NULL, NULL, NULL, NULL, PULocationID, DOLocationID, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       hvfhs_license_num, dispatching_base_num, NULL, SR_Flag
FROM hvfhv_trips
