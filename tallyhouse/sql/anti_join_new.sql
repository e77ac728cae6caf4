WITH items AS (
  SELECT update_ts, coalesce(json_extract_string(it, '$._id."$oid"'), json_extract_string(it, '$._id')) AS product_id
  FROM (SELECT update_ts, unnest(CAST(json_extract(doc, '$.menu[*]') AS JSON[])) AS it FROM restaurant_docs)
)
SELECT product_id, min(update_ts) AS first_seen FROM items
WHERE update_ts >= TIMESTAMP '2026-01-01 00:00:00' AND product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM items WHERE update_ts < TIMESTAMP '2026-01-01 00:00:00' AND product_id IS NOT NULL)
GROUP BY product_id
