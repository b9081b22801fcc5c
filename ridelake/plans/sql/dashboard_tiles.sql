SELECT tile, service_type, pickup_date, pickup_zone, trip_year, trip_month, trips,
  CASE WHEN tile = 'service' THEN trips / sum(trips) OVER (PARTITION BY tile) END AS share
FROM (
  SELECT
    CASE GROUPING(pickup_date, service_type, pickup_zone, trip_year, trip_month)
      WHEN 7 THEN 'day_service' WHEN 31 THEN 'total' WHEN 23 THEN 'service' WHEN 27 THEN 'zone'
      WHEN 28 THEN 'month' END AS tile,
    service_type, pickup_date, pickup_zone, trip_year, trip_month, count(*) AS trips
  FROM (
    SELECT CAST(pickup_datetime AS DATE) AS pickup_date, year(pickup_datetime) AS trip_year,
      month(pickup_datetime) AS trip_month, service_type, pickup_zone
    FROM fact_trips
  )
  GROUP BY GROUPING SETS ((pickup_date, service_type), (), (service_type), (pickup_zone), (trip_year, trip_month))
)
