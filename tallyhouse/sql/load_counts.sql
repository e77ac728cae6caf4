WITH couriers AS (SELECT DISTINCT json_extract_string(body, '$._id') AS k FROM courier_feed),
orders AS (SELECT DISTINCT object_id AS k FROM order_docs),
r AS (
  SELECT d.fetch_ts, json_extract_string(d.body, '$.delivery_id') AS delivery_id,
         CASE WHEN o.k IS NULL THEN 'unknown_order' WHEN c.k IS NULL THEN 'unknown_courier' ELSE 'accepted' END AS status
  FROM delivery_feed d
  LEFT JOIN orders o ON o.k = json_extract_string(d.body, '$.order_id')
  LEFT JOIN couriers c ON c.k = json_extract_string(d.body, '$.courier_id')
)
SELECT fetch_ts, count(*) AS rows_read, count(DISTINCT delivery_id) AS deliveries,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'unknown_order') AS unknown_order,
       count(*) FILTER (WHERE status = 'unknown_courier') AS unknown_courier
FROM r GROUP BY fetch_ts
