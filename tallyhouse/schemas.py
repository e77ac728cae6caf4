"""Payload schemas of the raw feeds and column lists of the warehouse tables.

Payload numbers are declared as strings and cast with ``try_cast`` afterwards: a quoted
``"450"`` and a bare ``450`` then read alike, and a malformed value becomes NULL rather than
failing the whole job.
"""

USER_DOC = "_id string, name string, login string, update_ts string"
RESTAURANT_DOC = (
    "_id string, name string, update_ts string, "
    "menu array<struct<_id: string, name: string, category: string, price: string>>"
)
ORDER_DOC = (
    "_id string, date string, final_status string, restaurant struct<id: string>, "
    "user struct<id: string>, cost string, update_ts string, "
    "order_items array<struct<id: string, name: string, price: string, quantity: string>>"
)
# The fields of an order that the detail layer reads.
ORDER_KEYS = (
    "_id string, date string, final_status string, restaurant struct<id: string>, "
    "user struct<id: string>"
)
PAYMENT_EVENT = (
    "user_id string, order_id string, order_date string, "
    "product_payments array<struct<product_id: string, product_name: string, price: string, "
    "quantity: string, product_cost: string, bonus_payment: string, bonus_grant: string>>"
)
RANK_EVENT = "user_id string, rank_id string, rank_name string, rank_award string"
BALANCE_EVENT = "user_id string, balance string"
COURIER_RECORD = "_id string, name string"
DELIVERY_RECORD = (
    "order_id string, order_ts string, delivery_id string, courier_id string, address string, "
    "delivery_ts string, rate string, sum string, tip_sum string"
)

# Event kinds of the bonus-system outbox.
PAYMENT = "bonus_transaction"
RANK_CHANGE = "user_rank"
BALANCE = "user_balance"
EVENT_KINDS = (PAYMENT, RANK_CHANGE, BALANCE)

# Warehouse tables (id, when present, is a surrogate key).
ENVELOPE = ["object_id", "object_value", "update_ts", "id"]
API_ENVELOPE = ["id", "object_id", "object_value", "load_ts"]
DM_USERS = ["id", "user_id", "user_name", "user_login"]
DM_RESTAURANTS = ["id", "restaurant_id", "restaurant_name", "active_from", "active_to"]
DM_PRODUCTS = ["id", "product_id", "product_name", "product_price", "active_from", "active_to", "restaurant_id"]
DM_TIMESTAMPS = ["id", "ts", "year", "month", "day", "time", "date"]
DM_ORDERS = ["id", "order_key", "order_status", "restaurant_id", "user_id", "ts", "courier_id"]
DM_COURIERS = ["id", "courier_id", "courier_name"]
FCT_PRODUCT_SALES = ["id", "order_key", "product_id", "count", "price", "total_sum", "bonus_payment", "bonus_grant"]
FCT_DELIVERIES = ["delivery_id", "order_key", "courier_id", "rate", "tip_sum", "delivery_ts", "load_ts"]
SETTLEMENT = [
    "restaurant_id", "restaurant_name", "settlement_date", "orders_count", "orders_total_sum",
    "orders_bonus_payment_sum", "orders_bonus_granted_sum", "order_processing_fee", "restaurant_reward_sum",
]
LEDGER = [
    "courier_id", "courier_name", "settlement_year", "settlement_month", "orders_count", "orders_total_sum",
    "rate_avg", "order_processing_fee", "courier_order_sum", "courier_tips_sum", "courier_reward_sum",
]
