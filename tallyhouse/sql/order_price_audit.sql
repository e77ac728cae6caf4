WITH latest AS (
  SELECT object_id, doc FROM order_docs QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, doc DESC) = 1
), dated AS (
  SELECT object_id, doc, coalesce(json_extract_string(doc, '$.restaurant.id."$oid"'), json_extract_string(doc, '$.restaurant.id')) AS restaurant_id,
         CASE WHEN json_type(doc, '$.date') = 'OBJECT' THEN replace(substr(json_extract_string(doc, '$.date."$date"'), 1, 19), 'T', ' ')
              ELSE json_extract_string(doc, '$.date') END AS d
  FROM latest
), orders AS (
  SELECT object_id, restaurant_id, doc, TRY_CAST(d AS TIMESTAMP) AS ts FROM dated
  WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), menus AS (
  SELECT object_id AS restaurant_id, update_ts, max(doc) AS menu FROM restaurant_docs GROUP BY ALL
), placed AS (
  SELECT o.*, m.update_ts, m.menu FROM orders o ASOF JOIN menus m ON o.restaurant_id = m.restaurant_id AND o.ts >= m.update_ts
), entries AS (
  SELECT restaurant_id, update_ts, unnest(CAST(json_extract(menu, '$.menu[*]') AS JSON[])) AS it, generate_subscripts(CAST(json_extract(menu, '$.menu[*]') AS JSON[]), 1) AS place
  FROM menus
), prices AS (
  SELECT restaurant_id, update_ts, coalesce(json_extract_string(it, '$._id."$oid"'), json_extract_string(it, '$._id')) AS product_id,
         TRY_CAST(json_extract_string(it, '$.price') AS DECIMAL(19,5)) AS menu_price
  FROM entries WHERE TRY_CAST(json_extract_string(it, '$.price') AS DECIMAL(19,5)) >= 0
  QUALIFY row_number() OVER (PARTITION BY restaurant_id, update_ts, product_id ORDER BY place) = 1
), lines AS (
  SELECT object_id, restaurant_id, update_ts, unnest(CAST(json_extract(doc, '$.order_items[*]') AS JSON[])) AS it,
         generate_subscripts(CAST(json_extract(doc, '$.order_items[*]') AS JSON[]), 1) - 1 AS position
  FROM placed
), items AS (
  SELECT object_id AS order_id, CAST(position AS INTEGER) AS position, restaurant_id, update_ts,
         coalesce(json_extract_string(it, '$.id."$oid"'), json_extract_string(it, '$.id')) AS product_id,
         TRY_CAST(json_extract_string(it, '$.quantity') AS INTEGER) AS quantity,
         TRY_CAST(json_extract_string(it, '$.price') AS DECIMAL(19,5)) AS charged_price
  FROM lines
)
SELECT order_id, position, i.restaurant_id, i.product_id, quantity, charged_price, menu_price,
       CAST((charged_price - menu_price) * quantity AS DECIMAL(19,5)) AS overcharge
FROM items i LEFT JOIN prices p ON p.restaurant_id = i.restaurant_id AND p.update_ts = i.update_ts AND p.product_id = i.product_id
WHERE i.product_id IS NOT NULL AND charged_price IS NOT NULL AND (menu_price IS NULL OR menu_price <> charged_price)
