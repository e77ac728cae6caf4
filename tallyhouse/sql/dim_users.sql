{{detail_layer}}
SELECT CAST(row_number() OVER (ORDER BY first_ts, object_id) AS BIGINT) AS id, user_id, user_name, user_login
FROM valid_users
