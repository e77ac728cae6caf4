{{detail_layer}}
SELECT order_key, product_id, delivery_id, order_status, courier_id, courier_name, settlement_year, settlement_month,
       total_sum, rate, tip_sum
FROM pairs
