{{detail_layer}}
SELECT order_key, courier_id FROM order_couriers
