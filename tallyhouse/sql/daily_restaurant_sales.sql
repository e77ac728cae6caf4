{{detail_layer}}
SELECT o.restaurant_id, r.restaurant_name, CAST(o.ts AS DATE) AS settlement_date,
       CAST(sum(s.count) AS BIGINT) AS units,
       CAST(sum(s.total_sum) AS DECIMAL(29,5)) AS total_sum,
       CAST(sum(s.bonus_payment) AS DECIMAL(29,5)) AS bonus_payment,
       CAST(sum(s.bonus_grant) AS DECIMAL(29,5)) AS bonus_grant
FROM sales s
JOIN known_orders o ON o.order_key = s.order_key
JOIN valid_restaurants r ON r.restaurant_id = o.restaurant_id
WHERE o.order_status = 'CLOSED'
GROUP BY 1, 2, 3
