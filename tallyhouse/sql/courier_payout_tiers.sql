{{detail_layer}}
SELECT courier_id, settlement_year, settlement_month, tier_percent, CAST(tier_floor AS DECIMAL(14,2)) AS tier_floor,
       CAST(greatest(orders_total_sum * CAST(tier_percent AS DECIMAL(4,0)) * CAST(0.01 AS DECIMAL(3,2)), CAST(tier_floor * orders_count AS DECIMAL(20,0))) AS DECIMAL(14,2)) AS payout
FROM tiers
