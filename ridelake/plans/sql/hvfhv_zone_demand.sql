SELECT date_trunc('hour', t.pickup_datetime)::timestamp AS pickup_hour, t.PULocationID AS pu_location_id, z.Zone AS pickup_zone, t.hvfhs_license_num,
       count(*) AS pickups, count(*) FILTER (WHERE t.SR_Flag = 'Y') AS shared_pickups,
       count(*) FILTER (WHERE t.SR_Flag = 'Y') / count(*) AS shared_share
FROM hvfhv_trips t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
GROUP BY ALL
