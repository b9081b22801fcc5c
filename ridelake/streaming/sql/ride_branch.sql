SELECT m.partition, m."offset",
  CASE WHEN r.total_amount >= 40.0 THEN 'rides.high_amount' ELSE 'rides.low_amount' END AS target_topic,
  m.key, m.value
FROM valid_messages m JOIN valid_rides r ON m.partition = r.partition AND m."offset" = r."offset"
