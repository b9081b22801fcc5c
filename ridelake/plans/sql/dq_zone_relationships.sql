SELECT service, column_name, location_id, count(*) AS rows
FROM (
  SELECT 'yellow' AS service, 'PULocationID' AS column_name, PULocationID AS location_id FROM yellow_trips
  UNION ALL SELECT 'yellow', 'DOLocationID', DOLocationID FROM yellow_trips
  UNION ALL SELECT 'green', 'PULocationID', PULocationID FROM green_trips
  UNION ALL SELECT 'green', 'DOLocationID', DOLocationID FROM green_trips
) t
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY 1, 2, 3
