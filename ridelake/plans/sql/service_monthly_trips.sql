SELECT service_type, trip_month, trips, trips = max(trips) OVER (PARTITION BY trip_month) AS busiest
FROM (
  SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS trip_month, count(*) AS trips
  FROM (SELECT service_type, pickup_datetime FROM fact_trips
        UNION ALL SELECT service_type, pickup_datetime FROM fact_fhv_trips)
  GROUP BY 1, 2
)
