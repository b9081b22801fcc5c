SELECT 'rides_by_hour' AS table_name, strftime("timestamp", '%Y-%m-%d %H') AS partition_start, count(*) AS total_rows FROM ride_messages GROUP BY ALL
UNION ALL SELECT 'trips_by_month', strftime(tpep_pickup_datetime, '%Y-%m'), count(*) FROM yellow_trips GROUP BY ALL
UNION ALL SELECT 'trips_by_zone_range', CAST(CAST(floor(PULocationID / 50) * 50 AS BIGINT) AS VARCHAR), count(*) FROM yellow_trips GROUP BY ALL
UNION ALL SELECT 'bookings_by_load_day', strftime(received_at, '%Y-%m-%d'), count(*) FROM booking_lines GROUP BY ALL
