{{detail_layer}}
SELECT courier_id, courier_name, settlement_year, settlement_month, CAST(orders_count AS BIGINT) AS orders_count,
       CAST(orders_total_sum AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(CAST((200 * rate_sum + pairs) // (2 * pairs) AS DECIMAL(20,0)) / 100 AS DECIMAL(3,2)) AS rate_avg,
       CAST(orders_total_sum * 0.25 AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(greatest(orders_total_sum * CAST(tier_percent AS DECIMAL(4,0)) * CAST(0.01 AS DECIMAL(3,2)), CAST(tier_floor * orders_count AS DECIMAL(20,0))) AS DECIMAL(14,2)) AS courier_order_sum,
       CAST(tips_sum AS DECIMAL(14,2)) AS courier_tips_sum,
       CAST(greatest(orders_total_sum * CAST(tier_percent AS DECIMAL(4,0)) * CAST(0.01 AS DECIMAL(3,2)), CAST(tier_floor * orders_count AS DECIMAL(20,0))) + tips_sum * 0.95 AS DECIMAL(14,2)) AS courier_reward_sum
FROM tiers
ORDER BY courier_id, settlement_year, settlement_month
