SELECT 'event' AS time_kind, vendorId, time_bucket(INTERVAL '1 minute', "timestamp") AS window_start,
  time_bucket(INTERVAL '1 minute', "timestamp") + INTERVAL '1 minute' AS window_end, count(*) AS ride_count
FROM valid_rides GROUP BY 1, 2, 3, 4
