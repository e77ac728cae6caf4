WITH items AS (
  SELECT object_id, update_ts, unnest(CAST(json_extract(doc, '$.menu[*]') AS JSON[])) AS it,
         unnest(range(CAST(coalesce(json_array_length(doc, '$.menu'), 0) AS BIGINT))) AS position
  FROM restaurant_docs
)
SELECT object_id AS restaurant_id, update_ts, CAST(position AS INTEGER) AS position,
       coalesce(json_extract_string(it, '$._id."$oid"'), json_extract_string(it, '$._id')) AS product_id,
       json_extract_string(it, '$.name') AS name, json_extract_string(it, '$.category') AS category,
       TRY_CAST(json_extract_string(it, '$.price') AS DECIMAL(19,5)) AS price
FROM items
