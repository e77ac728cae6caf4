WITH lines AS (
  SELECT id, event_value AS v, unnest(CAST(json_extract(event_value, '$.product_payments[*]') AS JSON[])) AS l,
         unnest(range(CAST(coalesce(json_array_length(event_value, '$.product_payments'), 0) AS BIGINT))) AS position
  FROM bonus_outbox WHERE event_type = 'bonus_transaction'
)
SELECT id, CAST(position AS INTEGER) AS position, json_extract_string(v, '$.order_id') AS order_id,
       CASE WHEN regexp_full_match(json_extract_string(v, '$.user_id'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(v, '$.user_id') AS BIGINT) END AS user_id,
       json_extract_string(l, '$.product_id') AS product_id, json_extract_string(l, '$.product_name') AS product_name,
       CASE WHEN regexp_full_match(json_extract_string(l, '$.quantity'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(l, '$.quantity') AS INTEGER) END AS quantity,
       TRY_CAST(json_extract_string(l, '$.price') AS DECIMAL(19,5)) AS price,
       TRY_CAST(json_extract_string(l, '$.product_cost') AS DECIMAL(19,5)) AS product_cost,
       TRY_CAST(json_extract_string(l, '$.bonus_payment') AS DECIMAL(19,5)) AS bonus_payment,
       TRY_CAST(json_extract_string(l, '$.bonus_grant') AS DECIMAL(19,5)) AS bonus_grant
FROM lines
