SELECT count(DISTINCT PULocationID) AS zones FROM green_trips
