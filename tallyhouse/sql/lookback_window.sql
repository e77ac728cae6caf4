WITH latest AS (
  SELECT json_extract_string(body, '$.delivery_id') AS delivery_id,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.delivery_ts'),
                                     '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(replace(json_extract_string(body, '$.delivery_ts'), 'T', ' ') AS TIMESTAMP) END AS delivery_ts
  FROM delivery_feed
  WHERE json_extract_string(body, '$.delivery_id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(body, '$.delivery_id') ORDER BY fetch_ts DESC, row_offset DESC) = 1
)
SELECT delivery_id, delivery_ts FROM latest
WHERE delivery_ts > TIMESTAMP '2026-03-15 00:00:00' - INTERVAL 7 DAY AND delivery_ts <= TIMESTAMP '2026-03-15 00:00:00'
