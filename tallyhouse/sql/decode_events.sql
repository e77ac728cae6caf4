SELECT id, event_ts, event_type,
       CASE WHEN event_type IN ('bonus_transaction', 'user_rank', 'user_balance')
             AND regexp_full_match(json_extract_string(event_value, '$.user_id'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(event_value, '$.user_id') AS BIGINT) END AS user_id,
       CASE WHEN event_type = 'bonus_transaction' THEN json_extract_string(event_value, '$.order_id') END AS order_id,
       CASE WHEN event_type = 'bonus_transaction'
             AND regexp_full_match(json_extract_string(event_value, '$.order_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_CAST(json_extract_string(event_value, '$.order_date') AS TIMESTAMP) END AS order_date,
       CASE WHEN event_type = 'bonus_transaction' THEN CAST(json_array_length(event_value, '$.product_payments') AS INTEGER) END AS lines,
       CASE WHEN event_type = 'user_rank' AND regexp_full_match(json_extract_string(event_value, '$.rank_id'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(event_value, '$.rank_id') AS BIGINT) END AS rank_id,
       CASE WHEN event_type = 'user_rank' THEN json_extract_string(event_value, '$.rank_name') END AS rank_name,
       CASE WHEN event_type = 'user_rank' THEN TRY_CAST(json_extract_string(event_value, '$.rank_award') AS DECIMAL(19,5)) END AS rank_award,
       CASE WHEN event_type = 'user_balance' THEN TRY_CAST(json_extract_string(event_value, '$.balance') AS DECIMAL(19,5)) END AS balance
FROM bonus_outbox
