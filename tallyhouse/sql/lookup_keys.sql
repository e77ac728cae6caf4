WITH users AS (
  SELECT object_id, CAST(row_number() OVER (ORDER BY min(update_ts), object_id) AS BIGINT) AS user_sk
  FROM user_docs GROUP BY object_id
), restaurants AS (
  SELECT object_id, CAST(row_number() OVER (ORDER BY min(update_ts), object_id) AS BIGINT) AS restaurant_sk
  FROM restaurant_docs GROUP BY object_id
), latest AS (
  SELECT object_id, doc FROM order_docs
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, doc DESC) = 1
), o AS (
  SELECT object_id AS order_key,
         coalesce(json_extract_string(doc, '$.user.id."$oid"'), json_extract_string(doc, '$.user.id')) AS user_ref,
         coalesce(json_extract_string(doc, '$.restaurant.id."$oid"'), json_extract_string(doc, '$.restaurant.id')) AS restaurant_ref
  FROM latest
)
SELECT o.order_key, o.user_ref, u.user_sk, o.restaurant_ref, r.restaurant_sk
FROM o LEFT JOIN users u ON u.object_id = o.user_ref LEFT JOIN restaurants r ON r.object_id = o.restaurant_ref
