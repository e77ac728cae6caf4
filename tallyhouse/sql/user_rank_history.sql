WITH r AS (
  SELECT id,
         CASE WHEN regexp_full_match(json_extract_string(event_value, '$.user_id'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(event_value, '$.user_id') AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(json_extract_string(event_value, '$.rank_id'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(event_value, '$.rank_id') AS BIGINT) END AS rank_id,
         json_extract_string(event_value, '$.rank_name') AS rank_name
  FROM bonus_outbox WHERE event_type = 'user_rank'
)
SELECT r.id, r.user_id, r.rank_id, r.rank_name,
       lag(r.rank_id) OVER (PARTITION BY r.user_id ORDER BY r.id) AS previous_rank_id,
       k.bonus_percent AS percent
FROM r LEFT JOIN bonus_ranks k ON k.id = r.rank_id
