{{detail_layer}}
SELECT delivery_id, order_key, courier_id, rate, tip_sum, delivery_ts, load_ts FROM fact_deliveries
