WITH latest AS (
  SELECT object_id, doc FROM restaurant_docs
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, doc DESC) = 1
), menus AS (
  SELECT DISTINCT object_id,
         coalesce(json_extract_string(it, '$._id."$oid"'), json_extract_string(it, '$._id')) AS key
  FROM (SELECT object_id, unnest(CAST(json_extract(doc, '$.menu[*]') AS JSON[])) AS it FROM latest)
), lines AS (
  SELECT CAST(id AS VARCHAR) || '/' || json_extract_string(l, '$.product_id') AS key
  FROM (SELECT id, unnest(CAST(json_extract(event_value, '$.product_payments[*]') AS JSON[])) AS l
        FROM bonus_outbox WHERE event_type = 'bonus_transaction')
), keys AS (
  SELECT 'outbox_id' AS rule, CAST(id AS VARCHAR) AS key FROM bonus_outbox
  UNION ALL SELECT 'event_line', key FROM lines
  UNION ALL SELECT 'menu_product', key FROM menus
  UNION ALL SELECT 'fetch_delivery', CAST(fetch_ts AS VARCHAR) || '/' || json_extract_string(body, '$.delivery_id') FROM delivery_feed
)
SELECT rule, key, count(*) AS occurrences FROM keys WHERE key IS NOT NULL GROUP BY rule, key HAVING count(*) > 1
