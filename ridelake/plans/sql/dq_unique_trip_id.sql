SELECT trip_id, count(*) AS occurrences FROM fact_trips WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
