SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM (
SELECT 'unique_stg_green_trip_id' AS test_name, 'stg_green' AS model, 'trip_id' AS column_name, 'warn' AS severity,
  (SELECT count(*) FROM (SELECT trip_id FROM stg_green WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'not_null_stg_green_trip_id', 'stg_green', 'trip_id', 'warn',
  (SELECT count(*) FROM stg_green WHERE trip_id IS NULL)
UNION ALL
SELECT 'relationships_stg_green_pu_location_id', 'stg_green', 'pu_location_id', 'warn',
  (SELECT count(*) FROM stg_green WHERE pu_location_id IS NOT NULL
     AND pu_location_id NOT IN (SELECT LocationID FROM taxi_zones))
UNION ALL
SELECT 'relationships_stg_green_do_location_id', 'stg_green', 'do_location_id', 'warn',
  (SELECT count(*) FROM stg_green WHERE do_location_id IS NOT NULL
     AND do_location_id NOT IN (SELECT LocationID FROM taxi_zones))
UNION ALL
SELECT 'accepted_values_stg_green_payment_type', 'stg_green', 'payment_type', 'warn',
  (SELECT count(*) FROM stg_green WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6))
UNION ALL
SELECT 'not_null_monthly_zone_revenue_revenue_monthly_total_amount', 'monthly_zone_revenue',
  'revenue_monthly_total_amount', 'error',
  (SELECT count(*) FROM (SELECT sum(total_amount) AS total FROM fact_trips
                         GROUP BY pickup_zone, date_trunc('month', pickup_datetime), service_type)
   WHERE total IS NULL)
)
