WITH pos AS (
  SELECT object_id, CAST(row_number() OVER (ORDER BY min(update_ts), object_id) AS BIGINT) AS position
  FROM order_docs GROUP BY object_id
), latest AS (
  SELECT object_id, coalesce(json_extract_string(doc, '$.user.id."$oid"'), json_extract_string(doc, '$.user.id')) AS user_ref
  FROM order_docs
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, doc DESC) = 1
), o AS (
  SELECT l.object_id, p.position, l.user_ref,
         l.user_ref IS NOT NULL AND l.user_ref IN (SELECT object_id FROM user_docs) AS ok
  FROM latest l JOIN pos p USING (object_id)
)
SELECT object_id AS order_key, position, user_ref FROM o
WHERE position < coalesce((SELECT min(position) FROM o WHERE NOT ok), 9223372036854775807)
