"""Marts: daily restaurant settlement and monthly courier ledger.

Both read the detail layer: known orders (``order_key, order_status, restaurant_id, user_id,
ts``), the sales fact, the delivery fact and the dimensions.

Scale notes. Sales are pre-aggregated per order before joining the orders, on the key that the tables are
bucketed by, so neither step shuffles. The
ledger is defined over every (sales line x delivery) pair of an order; instead of emitting the
pairs it uses per-order sums (k lines with total S, m deliveries with rating sum R and tips P
give k*m pairs, S*m sales, R*k rating and P*k tips). Restaurant and courier groups are combined
map-side, so a restaurant with a tenth of all orders is never one huge task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas as S
from tallyhouse.functions.money import (
    courier_payout, dec, mean_rating, processing_fee, restaurant_reward, tier_floor, tier_percent, to_money,
    TIP_SHARE,
)
from tallyhouse.operators.merge import upsert

CLOSED = "CLOSED"
LEDGER_ORDER = ["courier_id", "settlement_year", "settlement_month"]


def closed_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'CLOSED' (case-sensitive)."""
    return orders.where(F.col("order_status") == F.lit(CLOSED))


def sales_star(sales: DataFrame, orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Sales facts widened with the order's status, date and restaurant (any status)."""
    o = orders.select("order_key", "order_status", F.to_date("ts").alias("settlement_date"), "restaurant_id")
    r = restaurants.select("restaurant_id", "restaurant_name")
    return sales.join(o, "order_key").join(r, "restaurant_id").select(
        "order_key", "product_id", "order_status", "settlement_date", "restaurant_id", "restaurant_name",
        "count", "total_sum", "bonus_payment", "bonus_grant",
    )


def daily_restaurant_sales(sales: DataFrame, orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Exact, unrounded daily sums per restaurant over closed orders."""
    per_order = sales.groupBy("order_key").agg(
        F.sum(F.col("count").cast("long")).alias("units"),
        F.sum("total_sum").alias("total_sum"),
        F.sum("bonus_payment").alias("bonus_payment"),
        F.sum("bonus_grant").alias("bonus_grant"),
    )
    o = closed_orders(orders).select("order_key", "restaurant_id", F.to_date("ts").alias("settlement_date"))
    r = restaurants.select("restaurant_id", "restaurant_name")
    return per_order.join(o, "order_key").join(r, "restaurant_id").groupBy(
        "restaurant_id", "restaurant_name", "settlement_date"
    ).agg(
        F.sum("units").cast("long").alias("units"),
        F.sum("total_sum").cast("decimal(29,5)").alias("total_sum"),
        F.sum("bonus_payment").cast("decimal(29,5)").alias("bonus_payment"),
        F.sum("bonus_grant").cast("decimal(29,5)").alias("bonus_grant"),
    )


def settlement_report(sales: DataFrame, orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Daily settlement per restaurant over closed orders.

    ``orders_count`` is units sold, not orders. With T = sales and B = bonus paid:
    fee = 25% of T, reward = 75% of T - B (may be negative); bonus granted is reported but not
    deducted. Each money column is computed exactly and rounded half up once."""
    d = daily_restaurant_sales(sales, orders, restaurants)
    t, b = F.col("total_sum"), F.col("bonus_payment")
    return d.select(
        "restaurant_id", "restaurant_name", "settlement_date",
        F.col("units").alias("orders_count"),
        to_money(t).alias("orders_total_sum"),
        to_money(b).alias("orders_bonus_payment_sum"),
        to_money(F.col("bonus_grant")).alias("orders_bonus_granted_sum"),
        to_money(processing_fee(t)).alias("order_processing_fee"),
        to_money(restaurant_reward(t, b)).alias("restaurant_reward_sum"),
    )


def refresh_settlement(prior: DataFrame | None, current: DataFrame) -> DataFrame:
    """Upsert a freshly computed settlement into the stored one: recomputed days take the new
    numbers but keep their stored restaurant name; stale days stay; nothing is deleted."""
    return upsert(prior, current.select(*S.SETTLEMENT), ["restaurant_id", "settlement_date"], keep=["restaurant_name"])


def changed_days(sales: DataFrame, orders: DataFrame, old_sales: DataFrame, old_orders: DataFrame) -> DataFrame:
    """Restaurants and days whose settlement can differ from the one made from the old tables: those of
    orders that are new or have another status, and of orders with new or changed sales."""
    def changed(now: DataFrame, before: DataFrame, columns: list[str]) -> DataFrame:
        same = [now[name].eqNullSafe(before[name]) for name in columns]
        return now.join(before, same, "left_anti").select("order_key")

    facts = ["order_key", "product_id", "count", "total_sum", "bonus_payment", "bonus_grant"]
    keys = changed(orders, old_orders, ["order_key", "order_status"]).union(changed(sales, old_sales, facts)).distinct()
    return orders.join(keys, "order_key", "left_semi").select("restaurant_id", F.to_date("ts").alias("day")).distinct()


def _courier_orders(orders: DataFrame, order_couriers: DataFrame) -> DataFrame:
    """Known orders with their courier, as set on the order, and the order's year and month."""
    return orders.join(order_couriers.where(F.col("courier_id").isNotNull()), "order_key").select(
        "order_key", "order_status", "courier_id", F.year("ts").alias("settlement_year"), F.month("ts").alias("settlement_month"))


def delivery_star(
    sales: DataFrame, orders: DataFrame, order_couriers: DataFrame, couriers: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Every sales line of an order paired with every delivery of that order (k x m rows), with
    the order's courier (not the delivery's) and the order's year and month. Everything that joins on the
    order comes first, the courier's name last."""
    o = _courier_orders(orders, order_couriers)
    d = deliveries.select("order_key", "delivery_id", "rate", "tip_sum")
    pairs = sales.select("order_key", "product_id", "total_sum").join(o, "order_key").join(d, "order_key")
    return pairs.join(couriers.select("courier_id", "courier_name"), "courier_id").select(
        "order_key", "product_id", "delivery_id", "order_status", "courier_id", "courier_name",
        "settlement_year", "settlement_month", "total_sum", "rate", "tip_sum",
    )


def courier_month_stats(
    sales: DataFrame, orders: DataFrame, order_couriers: DataFrame, couriers: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Per courier and order month, over the (sales line x delivery) pairs of closed orders:
    distinct orders, sales, number of pairs, rating sum and tips (tips repeat per line).

    Computed from per-order sums, so no pair is ever materialized."""
    lines = sales.groupBy("order_key").agg(F.count(F.lit(1)).alias("k"), F.sum("total_sum").alias("s"))
    dels = deliveries.groupBy("order_key").agg(
        F.count(F.lit(1)).alias("m"), F.sum(F.col("rate").cast("long")).alias("r"), F.sum("tip_sum").alias("p"))
    o = _courier_orders(closed_orders(orders), order_couriers)
    per = o.join(lines, "order_key").join(dels, "order_key").join(couriers.select("courier_id", "courier_name"), "courier_id")
    return per.groupBy("courier_id", "courier_name", "settlement_year", "settlement_month").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum(F.col("s") * F.col("m").cast("decimal(20,0)")).cast("decimal(29,5)").alias("orders_total_sum"),
        F.sum(F.col("k") * F.col("m")).cast("long").alias("pairs"),
        F.sum(F.col("r") * F.col("k")).cast("long").alias("rate_sum"),
        F.sum(F.col("p") * F.col("k").cast("decimal(20,0)")).cast("decimal(24,2)").alias("tips_sum"),
    )


def courier_payout_tiers(stats: DataFrame) -> DataFrame:
    """Tier of each courier month by its unrounded mean rating, and the month's payout:
    max(percent of sales, floor x orders), rounded half up."""
    pct = tier_percent(F.col("rate_sum"), F.col("pairs"))
    floor = tier_floor(F.col("rate_sum"), F.col("pairs"))
    return stats.select(
        "courier_id", "settlement_year", "settlement_month",
        pct.cast("int").alias("tier_percent"), floor.cast("decimal(14,2)").alias("tier_floor"),
        to_money(courier_payout(F.col("orders_total_sum"), F.col("orders_count"), pct, floor)).alias("payout"),
    )


def courier_ledger(stats: DataFrame) -> DataFrame:
    """Monthly courier payout, rebuilt in full.

    Kept as the business defines it, including its quirks: tips and ratings are counted once per
    (sales line x delivery) pair of an order, so tips repeat per line and sales repeat per
    delivery; the month and the courier come from the order, not the delivery; the payout floor
    applies to the month's mean order. fee = 25% of sales; courier_order_sum = max(pct x sales,
    floor x orders); reward = courier_order_sum + 95% of tips. Exact decimals, rounded half up."""
    t, n = F.col("orders_total_sum"), F.col("orders_count")
    pct = tier_percent(F.col("rate_sum"), F.col("pairs"))
    floor = tier_floor(F.col("rate_sum"), F.col("pairs"))
    payout = courier_payout(t, n, pct, floor)
    return stats.select(
        "courier_id", "courier_name",
        F.col("settlement_year").cast("int").alias("settlement_year"),
        F.col("settlement_month").cast("int").alias("settlement_month"),
        n.cast("long").alias("orders_count"),
        to_money(t).alias("orders_total_sum"),
        mean_rating(F.col("rate_sum"), F.col("pairs")).alias("rate_avg"),
        to_money(processing_fee(t)).alias("order_processing_fee"),
        to_money(payout).alias("courier_order_sum"),
        to_money(F.col("tips_sum")).alias("courier_tips_sum"),
        to_money(payout + F.col("tips_sum") * dec(TIP_SHARE)).alias("courier_reward_sum"),
    )
