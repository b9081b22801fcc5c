SELECT z.Zone AS Zone, count(*) AS trips
FROM fhv_trips t LEFT JOIN taxi_zones z ON t.PUlocationID = z.LocationID
GROUP BY 1
ORDER BY trips, Zone NULLS LAST
LIMIT 5
