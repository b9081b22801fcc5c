-- Green trips with each numeric column's nulls filled by its upper median: the element at
-- index n // 2 of the column's sorted non-null, non-NaN values.
WITH sorted AS (
  SELECT
    list_sort(list(VendorID) FILTER (WHERE VendorID IS NOT NULL)) AS VendorID,
    list_sort(list(RatecodeID) FILTER (WHERE RatecodeID IS NOT NULL)) AS RatecodeID,
    list_sort(list(PULocationID) FILTER (WHERE PULocationID IS NOT NULL)) AS PULocationID,
    list_sort(list(DOLocationID) FILTER (WHERE DOLocationID IS NOT NULL)) AS DOLocationID,
    list_sort(list(passenger_count) FILTER (WHERE passenger_count IS NOT NULL)) AS passenger_count,
    list_sort(list(payment_type) FILTER (WHERE payment_type IS NOT NULL)) AS payment_type,
    list_sort(list(trip_type) FILTER (WHERE trip_type IS NOT NULL)) AS trip_type,
    list_sort(list(trip_distance) FILTER (WHERE trip_distance IS NOT NULL AND NOT isnan(trip_distance))) AS trip_distance,
    list_sort(list(fare_amount) FILTER (WHERE fare_amount IS NOT NULL AND NOT isnan(fare_amount))) AS fare_amount,
    list_sort(list(extra) FILTER (WHERE extra IS NOT NULL AND NOT isnan(extra))) AS extra,
    list_sort(list(mta_tax) FILTER (WHERE mta_tax IS NOT NULL AND NOT isnan(mta_tax))) AS mta_tax,
    list_sort(list(tip_amount) FILTER (WHERE tip_amount IS NOT NULL AND NOT isnan(tip_amount))) AS tip_amount,
    list_sort(list(tolls_amount) FILTER (WHERE tolls_amount IS NOT NULL AND NOT isnan(tolls_amount))) AS tolls_amount,
    list_sort(list(ehail_fee) FILTER (WHERE ehail_fee IS NOT NULL AND NOT isnan(ehail_fee))) AS ehail_fee,
    list_sort(list(improvement_surcharge) FILTER (WHERE improvement_surcharge IS NOT NULL AND NOT isnan(improvement_surcharge))) AS improvement_surcharge,
    list_sort(list(total_amount) FILTER (WHERE total_amount IS NOT NULL AND NOT isnan(total_amount))) AS total_amount,
    list_sort(list(congestion_surcharge) FILTER (WHERE congestion_surcharge IS NOT NULL AND NOT isnan(congestion_surcharge))) AS congestion_surcharge
  FROM green_trips
), medians AS (
  SELECT
    VendorID[len(VendorID) // 2 + 1] AS VendorID,
    RatecodeID[len(RatecodeID) // 2 + 1] AS RatecodeID,
    PULocationID[len(PULocationID) // 2 + 1] AS PULocationID,
    DOLocationID[len(DOLocationID) // 2 + 1] AS DOLocationID,
    passenger_count[len(passenger_count) // 2 + 1] AS passenger_count,
    payment_type[len(payment_type) // 2 + 1] AS payment_type,
    trip_type[len(trip_type) // 2 + 1] AS trip_type,
    trip_distance[len(trip_distance) // 2 + 1] AS trip_distance,
    fare_amount[len(fare_amount) // 2 + 1] AS fare_amount,
    extra[len(extra) // 2 + 1] AS extra,
    mta_tax[len(mta_tax) // 2 + 1] AS mta_tax,
    tip_amount[len(tip_amount) // 2 + 1] AS tip_amount,
    tolls_amount[len(tolls_amount) // 2 + 1] AS tolls_amount,
    ehail_fee[len(ehail_fee) // 2 + 1] AS ehail_fee,
    improvement_surcharge[len(improvement_surcharge) // 2 + 1] AS improvement_surcharge,
    total_amount[len(total_amount) // 2 + 1] AS total_amount,
    congestion_surcharge[len(congestion_surcharge) // 2 + 1] AS congestion_surcharge
  FROM sorted
)
SELECT
  coalesce(t.VendorID, CAST(m.VendorID AS INTEGER)) AS VendorID,
  t.lpep_pickup_datetime,
  t.lpep_dropoff_datetime,
  t.store_and_fwd_flag,
  coalesce(t.RatecodeID, CAST(m.RatecodeID AS INTEGER)) AS RatecodeID,
  coalesce(t.PULocationID, CAST(m.PULocationID AS INTEGER)) AS PULocationID,
  coalesce(t.DOLocationID, CAST(m.DOLocationID AS INTEGER)) AS DOLocationID,
  coalesce(t.passenger_count, CAST(m.passenger_count AS INTEGER)) AS passenger_count,
  coalesce(t.trip_distance, m.trip_distance) AS trip_distance,
  coalesce(t.fare_amount, m.fare_amount) AS fare_amount,
  coalesce(t.extra, m.extra) AS extra,
  coalesce(t.mta_tax, m.mta_tax) AS mta_tax,
  coalesce(t.tip_amount, m.tip_amount) AS tip_amount,
  coalesce(t.tolls_amount, m.tolls_amount) AS tolls_amount,
  coalesce(t.ehail_fee, m.ehail_fee) AS ehail_fee,
  coalesce(t.improvement_surcharge, m.improvement_surcharge) AS improvement_surcharge,
  coalesce(t.total_amount, m.total_amount) AS total_amount,
  coalesce(t.payment_type, CAST(m.payment_type AS INTEGER)) AS payment_type,
  coalesce(t.trip_type, CAST(m.trip_type AS INTEGER)) AS trip_type,
  coalesce(t.congestion_surcharge, m.congestion_surcharge) AS congestion_surcharge
FROM green_trips t, medians m
