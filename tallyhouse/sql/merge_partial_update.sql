WITH rec AS (
  SELECT fetch_ts, row_offset, json_extract_string(body, '$.delivery_id') AS delivery_id,
         json_extract_string(body, '$.order_id') AS order_id, json_extract_string(body, '$.courier_id') AS courier_id,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.rate'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(body, '$.rate') AS INTEGER) END AS rate,
         CASE WHEN json_type(body, '$.tip_sum') IS NULL THEN CAST(0 AS DECIMAL(14,2))
              ELSE TRY_CAST(json_extract_string(body, '$.tip_sum') AS DECIMAL(14,2)) END AS tip_sum,
         json_extract_string(body, '$.delivery_ts') AS delivery_ts
  FROM delivery_feed WHERE json_extract_string(body, '$.delivery_id') IS NOT NULL
), firsts AS (
  SELECT delivery_id, order_id, courier_id FROM rec
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY fetch_ts, row_offset) = 1
), lasts AS (
  SELECT delivery_id, rate, tip_sum, delivery_ts, count(*) OVER (PARTITION BY delivery_id) AS records FROM rec
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY fetch_ts DESC, row_offset DESC) = 1
)
SELECT f.delivery_id, f.order_id, f.courier_id, l.rate, l.tip_sum, l.delivery_ts, l.records
FROM firsts f JOIN lasts l USING (delivery_id)
