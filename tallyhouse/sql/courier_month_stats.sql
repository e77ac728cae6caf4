{{detail_layer}}
SELECT courier_id, settlement_year, settlement_month, CAST(orders_count AS BIGINT) AS orders_count,
       CAST(orders_total_sum AS DECIMAL(29,5)) AS orders_total_sum, CAST(pairs AS BIGINT) AS pairs,
       CAST(rate_sum AS BIGINT) AS rate_sum, CAST(tips_sum AS DECIMAL(24,2)) AS tips_sum
FROM courier_stats
