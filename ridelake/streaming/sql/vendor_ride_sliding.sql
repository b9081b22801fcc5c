SELECT vendorId, window_start, window_start + INTERVAL '10 minutes' AS window_end, count(*) AS ride_count
FROM (
  SELECT vendorId, time_bucket(INTERVAL '5 minutes', "timestamp") AS window_start FROM valid_rides
  UNION ALL
  SELECT vendorId, time_bucket(INTERVAL '5 minutes', "timestamp") - INTERVAL '5 minutes' FROM valid_rides
)
GROUP BY 1, 2
