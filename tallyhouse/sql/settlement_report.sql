{{detail_layer}}
SELECT o.restaurant_id, r.restaurant_name, CAST(o.ts AS DATE) AS settlement_date,
       CAST(sum(s.count) AS BIGINT) AS orders_count,
       CAST(sum(s.total_sum) AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(sum(s.bonus_payment) AS DECIMAL(14,2)) AS orders_bonus_payment_sum,
       CAST(sum(s.bonus_grant) AS DECIMAL(14,2)) AS orders_bonus_granted_sum,
       CAST(sum(s.total_sum) * 0.25 AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(sum(s.total_sum) * 0.75 - sum(s.bonus_payment) AS DECIMAL(14,2)) AS restaurant_reward_sum
FROM sales s
JOIN known_orders o ON o.order_key = s.order_key
JOIN valid_restaurants r ON r.restaurant_id = o.restaurant_id
WHERE o.order_status = 'CLOSED'
GROUP BY 1, 2, 3
