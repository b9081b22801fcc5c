WITH parsed AS (
  SELECT TRY_CAST(trim(substr(dispatching_base_num, 2)) AS BIGINT) AS n,
         pickup_datetime, dropOff_datetime, PUlocationID, DOlocationID
  FROM fhv_trips
)
SELECT CASE WHEN n IS NULL THEN NULL
            ELSE (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END)
                 || CASE WHEN length(lower(hex(n))) < 3 THEN lpad(lower(hex(n)), 3, '0') ELSE lower(hex(n)) END
       END AS base_id,
       pickup_datetime, dropOff_datetime, PUlocationID, DOlocationID
FROM parsed
