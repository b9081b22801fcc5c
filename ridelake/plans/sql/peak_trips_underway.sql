WITH trips AS (
  SELECT 'yellow' AS service_type, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM yellow_trips
  UNION ALL SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
  UNION ALL SELECT 'fhv', pickup_datetime, dropoff_datetime FROM fhv_trips
  UNION ALL SELECT 'hvfhv', pickup_datetime, dropoff_datetime FROM hvfhv_trips),
kept AS (SELECT * FROM trips WHERE b > a AND b < a + INTERVAL 24 HOURS),
changes AS (
  SELECT service_type, a AS moment, 1 AS change, 1 AS started FROM kept
  UNION ALL SELECT service_type, b, -1, 0 FROM kept
  UNION ALL SELECT DISTINCT service_type, date_trunc('day', a), 0, 0 FROM kept),
moments AS (SELECT service_type, moment, sum(change) AS change, sum(started) AS started FROM changes GROUP BY ALL),
totals AS (SELECT *, sum(change) OVER (PARTITION BY service_type ORDER BY moment) AS underway FROM moments),
days AS (SELECT *, max(underway) OVER (PARTITION BY service_type, CAST(moment AS DATE)) AS peak FROM totals)
SELECT service_type, CAST(moment AS DATE) AS trip_date, CAST(sum(started) AS BIGINT) AS trips_started, CAST(max(peak) AS BIGINT) AS peak_trips,
  min(moment) FILTER (WHERE underway = peak) AS peak_at
FROM days GROUP BY 1, 2 HAVING sum(started) > 0
