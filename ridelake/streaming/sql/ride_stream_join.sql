SELECT l.partition, l."offset", l."timestamp", r.partition AS resend_partition, r."offset" AS resend_offset,
  r."timestamp" AS resend_timestamp
FROM valid_messages l JOIN valid_messages r
  ON l.key = r.key AND l.value = r.value AND r."timestamp" >= l."timestamp"
  AND r."timestamp" <= l."timestamp" + INTERVAL '60 seconds'
  AND (r.partition != l.partition OR r."offset" != l."offset")
