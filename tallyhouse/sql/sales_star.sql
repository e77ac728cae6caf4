{{detail_layer}}
SELECT s.order_key, s.product_id, o.order_status, CAST(o.ts AS DATE) AS settlement_date, o.restaurant_id,
       r.restaurant_name, s.count, s.total_sum, s.bonus_payment, s.bonus_grant
FROM sales s
JOIN known_orders o ON o.order_key = s.order_key
JOIN valid_restaurants r ON r.restaurant_id = o.restaurant_id
