SELECT * FROM valid_rides
