{{detail_layer}}
SELECT CAST(row_number() OVER (ORDER BY event_id, position) AS BIGINT) AS id, order_key, product_id, count, price,
       total_sum, bonus_payment, bonus_grant
FROM sales
