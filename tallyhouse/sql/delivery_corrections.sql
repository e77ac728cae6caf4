WITH rec AS (
  SELECT fetch_ts, row_offset, json_extract_string(body, '$.delivery_id') AS delivery_id,
         json_extract_string(body, '$.courier_id') AS courier_id,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.rate'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(body, '$.rate') AS INTEGER) END AS rate,
         concat_ws(':',
                   CASE WHEN json_type(body, '$.tip_sum') IS NULL THEN 'absent'
                        WHEN json_type(body, '$.tip_sum') = 'NULL' THEN 'null' ELSE 'value' END,
                   CAST(CASE WHEN json_type(body, '$.tip_sum') IS NULL THEN CAST(0 AS DECIMAL(14,2))
                             ELSE TRY_CAST(json_extract_string(body, '$.tip_sum') AS DECIMAL(14,2)) END AS VARCHAR)) AS tip
  FROM delivery_feed WHERE json_extract_string(body, '$.delivery_id') IS NOT NULL
), prev AS (
  SELECT *, lag(rate) OVER w AS p_rate, lag(courier_id) OVER w AS p_courier, lag(tip) OVER w AS p_tip,
         lag(fetch_ts) OVER w AS p_fetch
  FROM rec WINDOW w AS (PARTITION BY delivery_id ORDER BY fetch_ts, row_offset)
)
SELECT delivery_id, fetch_ts, row_offset, rate IS DISTINCT FROM p_rate AS rate_changed,
       courier_id IS DISTINCT FROM p_courier AS courier_changed, tip IS DISTINCT FROM p_tip AS tip_changed,
       p_courier AS old_courier, courier_id AS new_courier
FROM prev
WHERE p_fetch IS NOT NULL
  AND (rate IS DISTINCT FROM p_rate OR courier_id IS DISTINCT FROM p_courier OR tip IS DISTINCT FROM p_tip)
