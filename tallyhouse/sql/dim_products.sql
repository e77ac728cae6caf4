{{detail_layer}}
SELECT CAST(row_number() OVER (ORDER BY staged_pos, position) AS BIGINT) AS id, product_id, product_name, product_price,
       active_from, TIMESTAMP '2099-12-31 00:00:00' AS active_to, restaurant_id
FROM valid_products
