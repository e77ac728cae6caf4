WITH users AS (SELECT DISTINCT object_id AS k FROM user_docs),
restaurants AS (SELECT DISTINCT object_id AS k FROM restaurant_docs),
orders AS (SELECT DISTINCT object_id AS k FROM order_docs),
products AS (
  SELECT DISTINCT coalesce(json_extract_string(it, '$._id."$oid"'), json_extract_string(it, '$._id')) AS k
  FROM (SELECT unnest(CAST(json_extract(doc, '$.menu[*]') AS JSON[])) AS it FROM restaurant_docs)
),
couriers AS (SELECT DISTINCT json_extract_string(body, '$._id') AS k FROM courier_feed),
payments AS (SELECT id, event_value FROM bonus_outbox WHERE event_type = 'bonus_transaction'),
refs AS (
  SELECT 'order_user' AS rule, object_id AS child,
         coalesce(json_extract_string(doc, '$.user.id."$oid"'), json_extract_string(doc, '$.user.id')) AS ref FROM order_docs
  UNION ALL
  SELECT 'order_restaurant', object_id,
         coalesce(json_extract_string(doc, '$.restaurant.id."$oid"'), json_extract_string(doc, '$.restaurant.id')) FROM order_docs
  UNION ALL SELECT 'payment_order', CAST(id AS VARCHAR), json_extract_string(event_value, '$.order_id') FROM payments
  UNION ALL
  SELECT 'payment_product', CAST(id AS VARCHAR), json_extract_string(l, '$.product_id')
  FROM (SELECT id, unnest(CAST(json_extract(event_value, '$.product_payments[*]') AS JSON[])) AS l FROM payments)
  UNION ALL SELECT 'bonus_user', CAST(id AS VARCHAR), order_user_id FROM bonus_users
  UNION ALL SELECT 'delivery_order', json_extract_string(body, '$.delivery_id'), json_extract_string(body, '$.order_id') FROM delivery_feed
  UNION ALL SELECT 'delivery_courier', json_extract_string(body, '$.delivery_id'), json_extract_string(body, '$.courier_id') FROM delivery_feed
)
SELECT DISTINCT rule, child, ref AS missing FROM refs
WHERE ref IS NOT NULL AND NOT (
     (rule IN ('order_user', 'bonus_user') AND ref IN (SELECT k FROM users))
  OR (rule = 'order_restaurant' AND ref IN (SELECT k FROM restaurants))
  OR (rule IN ('payment_order', 'delivery_order') AND ref IN (SELECT k FROM orders))
  OR (rule = 'payment_product' AND ref IN (SELECT k FROM products))
  OR (rule = 'delivery_courier' AND ref IN (SELECT k FROM couriers WHERE k IS NOT NULL)))
