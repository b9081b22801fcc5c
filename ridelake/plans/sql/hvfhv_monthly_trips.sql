SELECT hvfhs_license_num, CAST(date_trunc('month', pickup_datetime) AS DATE) AS trip_month, count(*) AS trips,
  count(*) FILTER (WHERE upper(trim(SR_Flag)) = 'Y') AS shared_trips,
  avg((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 3600000000.0) AS avg_duration_h,
  count(*) FILTER (WHERE upper(trim(SR_Flag)) = 'Y') / count(*) AS shared_share
FROM hvfhv_trips GROUP BY 1, 2
