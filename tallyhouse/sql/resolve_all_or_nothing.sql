WITH products AS (
  SELECT DISTINCT coalesce(json_extract_string(it, '$._id."$oid"'), json_extract_string(it, '$._id')) AS product_id
  FROM (SELECT unnest(CAST(json_extract(doc, '$.menu[*]') AS JSON[])) AS it FROM restaurant_docs)
), ev AS (
  SELECT id, event_value FROM bonus_outbox WHERE event_type = 'bonus_transaction'
), lines AS (
  SELECT id, json_extract_string(l, '$.product_id') AS product_id
  FROM (SELECT id, unnest(CAST(json_extract(event_value, '$.product_payments[*]') AS JSON[])) AS l FROM ev)
)
SELECT ev.id, CAST(count(lines.id) AS INTEGER) AS lines,
       CAST(count(lines.id) FILTER (WHERE p.product_id IS NULL) AS INTEGER) AS unknown,
       count(lines.id) FILTER (WHERE p.product_id IS NULL) = 0 AS accepted
FROM ev LEFT JOIN lines ON lines.id = ev.id LEFT JOIN products p ON p.product_id = lines.product_id
GROUP BY ev.id
