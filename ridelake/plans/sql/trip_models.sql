-- Staged green and yellow trips, zone dimension and trip facts in portable SQL.
-- Survivor of each (vendor, pickup time) group: first row with the other columns
-- sorted ascending, nulls first. Used as a common prefix by the model checks.
WITH stg_green AS (
  SELECT
    md5(CAST(VendorID AS VARCHAR) || '-' || strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) AS trip_id,
    CAST(VendorID AS BIGINT) AS vendor_id,
    CAST(RatecodeID AS BIGINT) AS ratecode_id,
    CAST(PULocationID AS BIGINT) AS pu_location_id,
    CAST(DOLocationID AS BIGINT) AS do_location_id,
    lpep_pickup_datetime AS pickup_datetime,
    lpep_dropoff_datetime AS dropoff_datetime,
    store_and_fwd_flag,
    CAST(passenger_count AS BIGINT) AS passenger_count,
    TRY_CAST(trip_distance AS DECIMAL(38, 9)) AS trip_distance,
    CAST(trip_type AS BIGINT) AS trip_type,
    TRY_CAST(fare_amount AS DECIMAL(38, 9)) AS fare_amount,
    TRY_CAST(extra AS DECIMAL(38, 9)) AS extra,
    TRY_CAST(mta_tax AS DECIMAL(38, 9)) AS mta_tax,
    TRY_CAST(tip_amount AS DECIMAL(38, 9)) AS tip_amount,
    TRY_CAST(tolls_amount AS DECIMAL(38, 9)) AS tolls_amount,
    TRY_CAST(ehail_fee AS DECIMAL(38, 9)) AS ehail_fee,
    TRY_CAST(improvement_surcharge AS DECIMAL(38, 9)) AS improvement_surcharge,
    TRY_CAST(total_amount AS DECIMAL(38, 9)) AS total_amount,
    CAST(payment_type AS BIGINT) AS payment_type,
    CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
      WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS payment_type_description,
    TRY_CAST(congestion_surcharge AS DECIMAL(38, 9)) AS congestion_surcharge
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY VendorID, lpep_pickup_datetime
      ORDER BY lpep_dropoff_datetime NULLS FIRST, store_and_fwd_flag NULLS FIRST, RatecodeID NULLS FIRST,
        PULocationID NULLS FIRST, DOLocationID NULLS FIRST, passenger_count NULLS FIRST,
        trip_distance NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST,
        tip_amount NULLS FIRST, tolls_amount NULLS FIRST, ehail_fee NULLS FIRST,
        improvement_surcharge NULLS FIRST, total_amount NULLS FIRST, payment_type NULLS FIRST,
        trip_type NULLS FIRST, congestion_surcharge NULLS FIRST) AS rn
    FROM green_trips WHERE VendorID IS NOT NULL
  ) WHERE rn = 1
),
stg_yellow AS (
  SELECT
    md5(CAST(VendorID AS VARCHAR) || '-' || strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) AS trip_id,
    CAST(VendorID AS BIGINT) AS vendor_id,
    CAST(RatecodeID AS BIGINT) AS ratecode_id,
    CAST(PULocationID AS BIGINT) AS pu_location_id,
    CAST(DOLocationID AS BIGINT) AS do_location_id,
    tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime,
    store_and_fwd_flag,
    CAST(passenger_count AS BIGINT) AS passenger_count,
    TRY_CAST(trip_distance AS DECIMAL(38, 9)) AS trip_distance,
    CAST(1 AS BIGINT) AS trip_type,
    TRY_CAST(fare_amount AS DECIMAL(38, 9)) AS fare_amount,
    TRY_CAST(extra AS DECIMAL(38, 9)) AS extra,
    TRY_CAST(mta_tax AS DECIMAL(38, 9)) AS mta_tax,
    TRY_CAST(tip_amount AS DECIMAL(38, 9)) AS tip_amount,
    TRY_CAST(tolls_amount AS DECIMAL(38, 9)) AS tolls_amount,
    CAST(0 AS DECIMAL(38, 9)) AS ehail_fee,
    TRY_CAST(improvement_surcharge AS DECIMAL(38, 9)) AS improvement_surcharge,
    TRY_CAST(total_amount AS DECIMAL(38, 9)) AS total_amount,
    CAST(payment_type AS BIGINT) AS payment_type,
    CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
      WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS payment_type_description,
    TRY_CAST(congestion_surcharge AS DECIMAL(38, 9)) AS congestion_surcharge
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY VendorID, tpep_pickup_datetime
      ORDER BY tpep_dropoff_datetime NULLS FIRST, passenger_count NULLS FIRST, trip_distance NULLS FIRST,
        RatecodeID NULLS FIRST, store_and_fwd_flag NULLS FIRST, PULocationID NULLS FIRST,
        DOLocationID NULLS FIRST, payment_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST,
        mta_tax NULLS FIRST, tip_amount NULLS FIRST, tolls_amount NULLS FIRST,
        improvement_surcharge NULLS FIRST, total_amount NULLS FIRST, congestion_surcharge NULLS FIRST) AS rn
    FROM yellow_trips WHERE VendorID IS NOT NULL
  ) WHERE rn = 1
),
dim_zones AS (
  SELECT CAST(LocationID AS BIGINT) AS locationid, Borough AS borough, Zone AS zone,
         replace(service_zone, 'Boro', 'Green') AS service_zone
  FROM taxi_zones
),
trips_unioned AS (
  SELECT *, 'Green' AS service_type FROM stg_green
  UNION ALL
  SELECT *, 'Yellow' AS service_type FROM stg_yellow
),
fact_trips AS (
  SELECT t.trip_id, t.vendor_id, t.service_type, t.ratecode_id, t.pu_location_id,
    pz.borough AS pickup_borough, pz.zone AS pickup_zone, t.do_location_id,
    dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, t.pickup_datetime, t.dropoff_datetime,
    t.store_and_fwd_flag, t.passenger_count, t.trip_distance, t.trip_type, t.fare_amount, t.extra,
    t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee, t.improvement_surcharge, t.total_amount,
    t.payment_type, t.payment_type_description, t.congestion_surcharge
  FROM trips_unioned t
  JOIN dim_zones pz ON t.pu_location_id = pz.locationid AND pz.borough != 'Unknown'
  JOIN dim_zones dz ON t.do_location_id = dz.locationid AND dz.borough != 'Unknown'
),
stg_fhv AS (
  SELECT dispatching_base_num,
    CAST(PUlocationID AS BIGINT) AS pu_location_id,
    CAST(DOlocationID AS BIGINT) AS do_location_id,
    pickup_datetime,
    dropOff_datetime AS dropoff_datetime,
    CAST(SR_Flag AS BIGINT) AS sr_flag
  FROM fhv_trips
  WHERE pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2020-01-01 00:00:00'
),
fact_fhv_trips AS (
  SELECT t.dispatching_base_num, 'Fhv' AS service_type, t.pu_location_id,
    pz.borough AS pickup_borough, pz.zone AS pickup_zone,
    dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
    t.pickup_datetime, t.dropoff_datetime, t.sr_flag
  FROM stg_fhv t
  JOIN dim_zones pz ON t.pu_location_id = pz.locationid AND pz.borough != 'Unknown'
  JOIN dim_zones dz ON t.do_location_id = dz.locationid AND dz.borough != 'Unknown'
)
