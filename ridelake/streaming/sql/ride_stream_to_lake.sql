SELECT partition, "offset", "timestamp", CAST("timestamp" AS DATE) AS message_date, vendorId, passenger_count,
  trip_distance, payment_type, total_amount
FROM valid_rides
