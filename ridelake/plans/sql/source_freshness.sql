SELECT 'booking_lines' AS source, max(received_at) AS max_loaded_at,
  (epoch_us(TIMESTAMP '2021-01-21 00:00:00') - epoch_us(max(received_at))) / 3600000000.0 AS age_hours,
  CASE WHEN (epoch_us(TIMESTAMP '2021-01-21 00:00:00') - epoch_us(max(received_at))) / 3600000000.0 > 24 THEN 'error'
       WHEN (epoch_us(TIMESTAMP '2021-01-21 00:00:00') - epoch_us(max(received_at))) / 3600000000.0 > 12 THEN 'warn'
       ELSE 'pass' END AS status
FROM booking_lines
