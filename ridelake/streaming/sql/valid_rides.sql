-- Valid ride messages: the value is a JSON object with the three codes as JSON integers
-- and the two amounts as JSON numbers, all present and non-null.
WITH decoded AS (
  SELECT partition, "offset", "timestamp", key, value, decode(value) AS v FROM ride_messages
), checked AS (
  SELECT *,
    v IS NOT NULL AND length(v) > 0 AND json_valid(v) AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.vendorId') IN ('UBIGINT', 'BIGINT')
    AND json_type(v, '$.passenger_count') IN ('UBIGINT', 'BIGINT')
    AND json_type(v, '$.payment_type') IN ('UBIGINT', 'BIGINT')
    AND json_type(v, '$.trip_distance') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(v, '$.total_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AS ok
  FROM decoded
), valid_messages AS (
  SELECT partition, "offset", "timestamp", key, value, v FROM checked WHERE ok
), valid_rides AS (
  SELECT partition, "offset", "timestamp",
    CAST(json_extract(v, '$.vendorId') AS INTEGER) AS vendorId,
    CAST(json_extract(v, '$.passenger_count') AS INTEGER) AS passenger_count,
    CAST(json_extract(v, '$.trip_distance') AS DOUBLE) AS trip_distance,
    CAST(json_extract(v, '$.payment_type') AS INTEGER) AS payment_type,
    CAST(json_extract(v, '$.total_amount') AS DOUBLE) AS total_amount
  FROM valid_messages
)
