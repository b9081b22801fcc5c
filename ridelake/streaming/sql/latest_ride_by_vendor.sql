SELECT vendorId, arg_max("timestamp", ("timestamp", partition, "offset")) AS "timestamp",
  arg_max(passenger_count, ("timestamp", partition, "offset")) AS passenger_count,
  arg_max(trip_distance, ("timestamp", partition, "offset")) AS trip_distance,
  arg_max(payment_type, ("timestamp", partition, "offset")) AS payment_type,
  arg_max(total_amount, ("timestamp", partition, "offset")) AS total_amount
FROM valid_rides GROUP BY vendorId
