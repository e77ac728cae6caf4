WITH e AS (
  SELECT id, json_extract_string(event_value, '$.order_date') AS raw
  FROM bonus_outbox WHERE event_type = 'bonus_transaction'
), t AS (
  SELECT id, raw, CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       THEN TRY_CAST(raw AS TIMESTAMP) END AS ts
  FROM e
)
SELECT id, raw, ts, strftime(ts, '%Y-%m-%d %H:%M:%S') AS back FROM t
