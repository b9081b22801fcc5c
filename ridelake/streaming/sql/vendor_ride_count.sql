SELECT vendorId, count(*) AS ride_count FROM valid_rides GROUP BY 1
