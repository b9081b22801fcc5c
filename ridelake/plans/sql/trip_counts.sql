SELECT count(*) AS rows, count(*) FILTER (WHERE fare_amount = 0) AS zero_fare_rows FROM green_trips
