SELECT vendorId, min("timestamp") AS session_start, max("timestamp") + INTERVAL '5 minutes' AS session_end,
  count(*) AS rides
FROM (
  SELECT *, sum(is_start) OVER (PARTITION BY vendorId ORDER BY "timestamp", partition, "offset") AS session
  FROM (
    SELECT *, CASE WHEN lag("timestamp") OVER (PARTITION BY vendorId ORDER BY "timestamp", partition, "offset") IS NULL
                     OR "timestamp" - lag("timestamp") OVER (PARTITION BY vendorId ORDER BY "timestamp", partition, "offset")
                        >= INTERVAL '5 minutes'
                   THEN 1 ELSE 0 END AS is_start
    FROM valid_rides
  )
)
GROUP BY vendorId, session
