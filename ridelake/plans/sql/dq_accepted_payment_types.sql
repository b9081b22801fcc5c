SELECT service, payment_type, count(*) AS rows
FROM (SELECT 'yellow' AS service, payment_type FROM yellow_trips
      UNION ALL SELECT 'green', payment_type FROM green_trips)
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)
GROUP BY 1, 2
