SELECT dispatching_base_num, pickup_datetime, dropOff_datetime AS dropoff_datetime,
  CAST(PUlocationID AS BIGINT) AS pu_location_id, CAST(DOlocationID AS BIGINT) AS do_location_id,
  CAST(SR_Flag AS BIGINT) AS sr_flag, Affiliated_base_number AS affiliated_base_number
FROM fhv_trips
