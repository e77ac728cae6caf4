SELECT object_id, update_ts,
       coalesce(json_extract_string(doc, '$._id."$oid"'), json_extract_string(doc, '$._id')) AS order_id,
       CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(d AS TIMESTAMP) END AS order_date,
       json_extract_string(doc, '$.final_status') AS final_status,
       coalesce(json_extract_string(doc, '$.restaurant.id."$oid"'), json_extract_string(doc, '$.restaurant.id')) AS restaurant_id,
       coalesce(json_extract_string(doc, '$.user.id."$oid"'), json_extract_string(doc, '$.user.id')) AS user_id,
       TRY_CAST(json_extract_string(doc, '$.cost') AS DECIMAL(19,5)) AS cost,
       CAST(json_array_length(doc, '$.order_items') AS INTEGER) AS items
FROM (
  SELECT *, CASE WHEN json_type(doc, '$.date') = 'OBJECT'
                 THEN replace(substr(json_extract_string(doc, '$.date."$date"'), 1, 19), 'T', ' ')
                 ELSE json_extract_string(doc, '$.date') END AS d
  FROM order_docs
)
