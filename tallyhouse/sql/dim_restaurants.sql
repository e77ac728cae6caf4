{{detail_layer}}
SELECT CAST(row_number() OVER (ORDER BY first_ts, object_id) AS BIGINT) AS id, restaurant_id, restaurant_name,
       active_from, TIMESTAMP '2099-12-31 00:00:00' AS active_to
FROM valid_restaurants
