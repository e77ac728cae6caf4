WITH latest AS (
  SELECT object_id, doc FROM order_docs QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, doc DESC) = 1
), closed AS (
  SELECT object_id, coalesce(json_extract_string(doc, '$.restaurant.id."$oid"'), json_extract_string(doc, '$.restaurant.id')) AS restaurant_id,
         unnest(CAST(json_extract(doc, '$.order_items[*]') AS JSON[])) AS item
  FROM latest WHERE json_extract_string(doc, '$.final_status') = 'CLOSED'
), baskets AS (
  SELECT DISTINCT object_id, restaurant_id, coalesce(json_extract_string(item, '$.id."$oid"'), json_extract_string(item, '$.id')) AS product
  FROM closed WHERE restaurant_id IS NOT NULL
    AND coalesce(json_extract_string(item, '$.id."$oid"'), json_extract_string(item, '$.id')) IS NOT NULL
), totals AS (
  SELECT restaurant_id, count(DISTINCT object_id) AS n FROM baskets GROUP BY ALL
), single AS (
  SELECT restaurant_id, product, count(*) AS orders FROM baskets GROUP BY ALL
), pairs AS (
  SELECT a.restaurant_id, a.product AS product_a, b.product AS product_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.object_id = b.object_id AND a.product < b.product GROUP BY ALL
)
SELECT p.restaurant_id, product_a, product_b, orders_together, x.orders AS orders_a, y.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * n / (CAST(x.orders AS DOUBLE) * y.orders) AS lift
FROM pairs p JOIN totals USING (restaurant_id)
JOIN single x ON x.restaurant_id = p.restaurant_id AND x.product = product_a
JOIN single y ON y.restaurant_id = p.restaurant_id AND y.product = product_b
