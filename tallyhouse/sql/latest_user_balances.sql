WITH b AS (
  SELECT CASE WHEN regexp_full_match(json_extract_string(event_value, '$.user_id'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(event_value, '$.user_id') AS BIGINT) END AS user_id,
         TRY_CAST(json_extract_string(event_value, '$.balance') AS DECIMAL(19,5)) AS balance,
         id AS event_id, event_ts
  FROM bonus_outbox WHERE event_type = 'user_balance'
)
SELECT b.user_id, b.balance, b.event_id, b.event_ts, u.order_user_id
FROM b LEFT JOIN bonus_users u ON u.id = b.user_id
WHERE b.user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY b.user_id ORDER BY b.event_id DESC) = 1
