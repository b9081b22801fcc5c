SELECT z.Borough AS borough, sum(t.total_amount) AS sum_total_amount
FROM green_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE CAST(t.lpep_pickup_datetime AS DATE) = DATE '2019-09-18' AND z.Borough != 'Unknown'
GROUP BY 1
HAVING sum(t.total_amount) > 50000
ORDER BY 2 DESC
