"""Detail layer: dimensions and facts loaded from staging.

Each loader takes the staged rows, the current target table (or None) and a cursor, and returns
a ``Load``: the new table, the rows it held back, skipped or quarantined (with a reason), and
its new cursor as a one-row frame. Every step is a set-based plan: lookups are joins, the
"stop at the first unresolved row" rule is one scalar cut, and "last line wins" is a partial
aggregate. Resolved orders and judged events are written once; table, rejects and cursor follow from them.

Natural keys (document ids) are the references between tables; surrogate ``id`` columns are
dense, assigned in staging order, and never change for a known key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from tallyhouse import schemas as S
from tallyhouse.functions.extjson import has_key, key_state, once, parse, unwrap_date, unwrap_id
from tallyhouse.functions.money import MONEY, amount
from tallyhouse.functions.timefmt import calendar_parts, open_end, parse_flexible, parse_seconds
from tallyhouse.operators.cursor import NO_CURSOR
from tallyhouse.operators.keys import next_ids
from tallyhouse.operators.merge import add_column, insert_missing, update_from, upsert
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.operators.resolve import accept_prefix, known, split_matched
from tallyhouse.plans.staging import staged_runs
from tallyhouse.storage import written

REJECT_COLUMNS = ["table", "record", "reason"]
YEAR_RANGE = (2020, 2499)
RATE_RANGE = (1, 5)


@dataclass
class Load:
    table: DataFrame
    rejects: DataFrame
    cursor: DataFrame


def _rejects(df: DataFrame, table: str, record: str | Column, reason: str | Column) -> DataFrame:
    rec = F.col(record) if isinstance(record, str) else record
    why = F.lit(reason) if isinstance(reason, str) else reason
    return df.select(F.lit(table).alias("table"), rec.cast("string").alias("record"), why.alias("reason"))


def _held(reason: Column, what: str) -> Column:
    """Why a waiting row waits: its own reason if it blocks, else the row before it that does."""
    return F.when(F.col("_blocks"), F.concat(reason, F.lit("; held with all later ones"))).otherwise(
        F.lit(f"held behind an earlier {what} that does not resolve")
    )


def _cursor(batch: DataFrame, col: str, previous: int) -> DataFrame:
    if not isinstance(batch.schema[col].dataType, (LongType, IntegerType)):
        return batch.agg(F.max(col).cast("string").alias("last_id"))
    return batch.agg(F.coalesce(F.max(col), F.lit(previous)).cast("long").alias("last_id"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _above(staged: DataFrame, cursor: int) -> DataFrame:
    if cursor == NO_CURSOR:
        return staged
    return staged.where(F.col("id") > F.lit(cursor))


# ----------------------------------------------------------------------------- parsing staged rows

def parse_staged_users(staged: DataFrame) -> DataFrame:
    docs = staged.select(F.col("id").alias("staged_id"), "object_id", once(parse("object_value", S.USER_DOC)).alias("p"))
    return docs.select("staged_id", "object_id", unwrap_id(F.col("p._id")).alias("_id"), "p.name", "p.login")


def parse_staged_restaurants(staged: DataFrame) -> DataFrame:
    docs = staged.select(F.col("id").alias("staged_id"), "object_id", once(parse("object_value", S.RESTAURANT_DOC)).alias("p"))
    menu = F.transform("p.menu", lambda m: m.withField("_id", unwrap_id(m["_id"])))
    return docs.select("staged_id", "object_id", unwrap_id(F.col("p._id")).alias("_id"), "p.name",
                       unwrap_date(F.col("p.update_ts")).alias("doc_update_ts"),
                       parse_seconds(unwrap_date(F.col("p.update_ts"))).alias("active_from"), menu.alias("menu"))


def order_fields(p: Column) -> dict[str, Column]:
    """The fields of a parsed order document that loaders use."""
    return {
        "order_key": unwrap_id(p["_id"]),
        "order_status": p["final_status"],
        "restaurant_id": unwrap_id(p["restaurant"]["id"]),
        "user_id": unwrap_id(p["user"]["id"]),
        "raw_date": unwrap_date(p["date"]),
    }


def parse_order_payload(text: Column) -> dict[str, Column]:
    p = parse(text, S.ORDER_DOC)
    fields = order_fields(p)
    return {**fields, "ts": parse_seconds(fields["raw_date"]), "cost": amount(p["cost"]), "items": F.size(p["order_items"])}


def parse_staged_orders(staged: DataFrame) -> DataFrame:
    """Each document is parsed once, and so is each field that a filter may test."""
    docs = staged.select(F.col("id").alias("staged_id"), "object_id", once(parse("object_value", S.ORDER_KEYS)).alias("p"))
    fields = F.struct(*[value.alias(name) for name, value in order_fields(F.col("p")).items()])
    orders = docs.select("staged_id", "object_id", once(fields).alias("f")).select("staged_id", "object_id", "f.*")
    return orders.select("staged_id", "object_id", F.coalesce("order_key", "object_id").alias("order_key"), "order_status",
                         "restaurant_id", "user_id", parse_seconds("raw_date").alias("ts"), "raw_date")


def orders_above(staged: DataFrame, cursor: int = NO_CURSOR) -> DataFrame:
    """Parsed orders above the cursor. ``staged`` has staged documents, or orders that are parsed already."""
    orders = staged if "order_key" in staged.columns else parse_staged_orders(staged)
    return orders if cursor == NO_CURSOR else orders.where(F.col("staged_id") > F.lit(cursor))


def payment_events(events: DataFrame, cursor: int = NO_CURSOR) -> DataFrame:
    """Payment events above the cursor with their parsed payload."""
    paid = events.where((F.col("event_type") == F.lit(S.PAYMENT)) & (F.col("id") > F.lit(cursor)))
    return paid.select(F.col("id").alias("event_id"), once(parse("event_value", S.PAYMENT_EVENT)).alias("p")).select(
        "event_id", F.col("p.order_id").alias("order_key"), F.col("p.user_id").try_cast("long").alias("user_id"),
        "p.order_date", F.col("p.product_payments").alias("lines"),
    )


def payment_lines(events: DataFrame, flag: str | None = None) -> DataFrame:
    """One row per product line of each payment event. Events without lines give none or, if a column ``flag``
    of the events is to be kept, one row without a line."""
    explode, kept = (F.posexplode, []) if flag is None else (F.posexplode_outer, [flag])
    return events.select("event_id", "order_key", "user_id", *kept, explode("lines").alias("position", "l")).select(
        "event_id", "position", "order_key", "user_id", *kept,
        F.col("l.product_id").alias("product_id"), F.col("l.product_name").alias("product_name"),
        F.col("l.quantity").try_cast("int").alias("quantity"),
        amount(F.col("l.price")).alias("price"), amount(F.col("l.product_cost")).alias("product_cost"),
        amount(F.col("l.bonus_payment")).alias("bonus_payment"), amount(F.col("l.bonus_grant")).alias("bonus_grant"),
    )


def delivery_fields(body: str = "body", parsed: Column | None = None) -> dict[str, Column]:
    """The fields of a delivery record; ``parsed`` is its body if that is parsed already."""
    p = parse(body, S.DELIVERY_RECORD) if parsed is None else parsed
    tip = p["tip_sum"].try_cast(MONEY)
    return {
        "delivery_id": p["delivery_id"],
        "order_id": p["order_id"],
        "courier_id": p["courier_id"],
        "rate": p["rate"].try_cast("int"),
        "tip_state": key_state(body, "tip_sum", p["tip_sum"]),
        "tip_sum": F.when(~has_key(body, "tip_sum"), F.lit(0).cast(MONEY)).otherwise(tip),
        "delivery_ts_text": p["delivery_ts"],
        "delivery_ts": parse_flexible(p["delivery_ts"]),
    }


# ----------------------------------------------------------------------------- dimensions

def _finish(new: DataFrame, target: DataFrame | None, order: list[str], columns: list[str]) -> DataFrame:
    """Number the new rows after the target's largest id and append them to the target."""
    new = next_ids(new, target, order).select(*columns)
    return new if target is None else target.select(*columns).unionByName(new)


def user_rows(staged: DataFrame, cursor: int = NO_CURSOR) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parsed staged users above the cursor: (valid rows, quarantined rows with reason, batch)."""
    batch = parse_staged_users(_above(staged, cursor))
    ok, bad = split_matched(batch, [("missing _id", F.col("_id").isNotNull()),
                                    ("missing name", F.col("name").isNotNull()),
                                    ("missing login", F.col("login").isNotNull())])
    rows = ok.select("staged_id", F.col("_id").alias("user_id"), F.col("name").alias("user_name"),
                     F.col("login").alias("user_login"))
    return rows, bad, batch


def load_users(staged: DataFrame, target: DataFrame | None = None, cursor: int = NO_CURSOR) -> Load:
    """dm_users: each user inserted once from its staged (latest) payload; a row missing
    ``_id``, ``name`` or ``login`` is quarantined. Text is kept verbatim."""
    rows, bad, batch = user_rows(staged, cursor)
    new = insert_missing(target, rows, ["user_id"], seq=["staged_id"])
    table = _finish(new, target, ["staged_id"], S.DM_USERS)
    return Load(table, _rejects(bad, "dm_users", "object_id", F.col("reason")), _cursor(batch, "staged_id", cursor))


def restaurant_rows(staged: DataFrame, cursor: int = NO_CURSOR) -> tuple[DataFrame, DataFrame, DataFrame]:
    batch = parse_staged_restaurants(_above(staged, cursor))
    ok, bad = split_matched(batch, [("missing _id", F.col("_id").isNotNull()),
                                    ("missing name", F.col("name").isNotNull()),
                                    ("missing update_ts", F.col("active_from").isNotNull())])
    rows = ok.select("staged_id", F.col("_id").alias("restaurant_id"), F.col("name").alias("restaurant_name"),
                     "active_from", open_end().alias("active_to"))
    return rows, bad, batch


def load_restaurants(staged: DataFrame, target: DataFrame | None = None, cursor: int = NO_CURSOR) -> Load:
    """dm_restaurants: inserted once; active_from = the payload's update_ts, active_to open.
    Rows are never closed or superseded."""
    rows, bad, batch = restaurant_rows(staged, cursor)
    new = insert_missing(target, rows, ["restaurant_id"], seq=["staged_id"])
    table = _finish(new, target, ["staged_id"], S.DM_RESTAURANTS)
    return Load(table, _rejects(bad, "dm_restaurants", "object_id", F.col("reason")), _cursor(batch, "staged_id", cursor))


def menu_items(restaurants: DataFrame) -> DataFrame:
    """One row per menu item of parsed restaurant rows, with its 0-based position."""
    return restaurants.select("staged_id", F.col("object_id").alias("restaurant_id"), "active_from",
                              F.posexplode("menu").alias("position", "m")).select(
        "staged_id", "restaurant_id", "active_from", "position",
        F.col("m._id").alias("product_id"), F.col("m.name").alias("product_name"),
        F.col("m.category").alias("category"), F.col("m.price").alias("raw_price"),
        amount(F.col("m.price")).alias("product_price"),
    )


def product_rows(staged: DataFrame, restaurants: DataFrame, cursor: int = NO_CURSOR):
    """Valid menu items of the staged restaurants accepted in order, before the first restaurant
    missing from dm_restaurants: (items, held restaurant, quarantined items, accepted restaurants).
    Restaurants are looked up by the id under which their document is staged."""
    batch = parse_staged_restaurants(_above(staged, cursor))
    flagged = known(batch, "object_id", restaurants, "restaurant_id", "_known")
    accepted, blocking = accept_prefix(flagged, F.col("_known"), "staged_id")
    items = menu_items(accepted)
    ok, bad = split_matched(items, [("missing _id", F.col("product_id").isNotNull()),
                                    ("missing name", F.col("product_name").isNotNull()),
                                    ("missing price", F.col("product_price").isNotNull()),
                                    ("negative price", F.col("product_price") >= F.lit(0))])
    rows = ok.select("staged_id", "position", "product_id", "product_name", "product_price",
                     "active_from", open_end().alias("active_to"), "restaurant_id")
    return first_per_key(rows, ["product_id"], ["staged_id", "position"]), blocking, bad, accepted


def load_products(
    staged: DataFrame, restaurants: DataFrame, target: DataFrame | None = None, cursor: int = NO_CURSOR
) -> Load:
    """dm_products: unseen menu items of staged restaurants.

    Restaurants are taken in staged order up to the first one missing from dm_restaurants (it
    and later ones wait). Items with a missing id or name, or a missing or negative price, are
    quarantined. The first valid item by (staged id, menu position) wins per product id, also
    when two restaurants list it. Known products never change."""
    rows, blocking, bad, accepted = product_rows(staged, restaurants, cursor)
    new = insert_missing(target, rows, ["product_id"])
    table = _finish(new, target, ["staged_id", "position"], S.DM_PRODUCTS)
    rejects = _union([
        _rejects(blocking, "dm_products", "object_id", _held(F.lit("restaurant not in dm_restaurants"), "restaurant")),
        _rejects(bad, "dm_products", F.concat_ws("/", "restaurant_id", F.col("position").cast("string")), F.col("reason")),
    ])
    return Load(table, rejects, _cursor(accepted, "staged_id", cursor))


def timestamp_rows(staged: DataFrame, cursor: int = NO_CURSOR) -> tuple[DataFrame, DataFrame, DataFrame]:
    batch = orders_above(staged, cursor)
    lo, hi = YEAR_RANGE
    ok, bad = split_matched(batch, [("missing or unparseable date", F.col("ts").isNotNull()),
                                    ("year out of range", F.year("ts").between(lo, hi))])
    return ok.select("ts").distinct(), bad, batch


def load_timestamps(staged: DataFrame, target: DataFrame | None = None, cursor: int = NO_CURSOR) -> Load:
    """dm_timestamps: one calendar row per distinct order timestamp, any status; a timestamp
    already present is not inserted again."""
    rows, bad, batch = timestamp_rows(staged, cursor)
    new = insert_missing(target, rows, ["ts"])
    parts = calendar_parts("ts")
    new = new.select("ts", *[v.alias(k) for k, v in parts.items()])
    table = _finish(new, target, ["ts"], S.DM_TIMESTAMPS)
    return Load(table, _rejects(bad, "dm_timestamps", "object_id", F.col("reason")), _cursor(batch, "staged_id", cursor))


def order_resolution(parsed: DataFrame, users: DataFrame, restaurants: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Parsed orders with ``reason`` = why the order does not resolve, or NULL if it does.
    The fields are tested in the order status, date, restaurant, user."""
    o = known(parsed, "restaurant_id", restaurants, "restaurant_id", "_r")
    o = known(o, "user_id", users, "user_id", "_u")
    o = known(o, "ts", timestamps, "ts", "_t")
    reason = (
        F.when(F.col("order_status").isNull(), F.lit("missing final_status"))
        .when(F.col("ts").isNull(), F.lit("missing or unparseable date"))
        .when(~F.col("_t"), F.lit("timestamp not in dm_timestamps"))
        .when(F.col("restaurant_id").isNull(), F.lit("missing restaurant.id"))
        .when(~F.col("_r"), F.lit("restaurant not in dm_restaurants"))
        .when(F.col("user_id").isNull(), F.lit("missing user.id"))
        .when(~F.col("_u"), F.lit("user not in dm_users"))
    )
    return o.withColumn("reason", reason).drop("_r", "_u", "_t")


def blocker_seq(resolved: DataFrame) -> int | None:
    """Staged id of the first order that does not resolve (a scalar), or None."""
    return resolved.where(F.col("reason").isNotNull()).agg(F.min("staged_id")).first()[0]


def one_per_order(orders: DataFrame) -> DataFrame:
    """One row per order key when several staged documents name the same key: the first staged
    one gives the row, as dm_orders inserts it, and the last gives the status, as a re-staged
    order updates only its status. Two partial aggregates, no sort of the orders."""
    cols = [c for c in orders.columns if c not in ("order_key", "order_status")]
    return orders.groupBy("order_key").agg(
        F.min_by(F.struct(*cols), "staged_id").alias("_first"),
        F.max_by("order_status", "staged_id").alias("order_status"),
    ).select("order_key", "order_status", "_first.*").select(*orders.columns)


def known_orders(staged: DataFrame, users: DataFrame, restaurants: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Every staged order that resolves, one per order key: the state dm_orders reaches once
    nothing blocks."""
    r = order_resolution(orders_above(staged), users, restaurants, timestamps)
    valid = r.where(F.col("reason").isNull()).select("staged_id", "order_key", "order_status", "restaurant_id", "user_id", "ts")
    return one_per_order(valid)


def load_orders(
    staged: DataFrame, users: DataFrame, restaurants: DataFrame, timestamps: DataFrame,
    target: DataFrame | None = None, cursor: int = NO_CURSOR,
) -> Load:
    """dm_orders: orders accepted in staged order up to the first one that does not resolve; it
    and all later ones wait for the next run. A re-staged known order changes status only;
    ``courier_id`` is left alone. Cursor = staged id of the last accepted order."""
    batch = written(order_resolution(orders_above(staged, cursor), users, restaurants, timestamps), "resolved-orders")
    accepted, blocking = accept_prefix(batch, F.col("reason").isNull(), "staged_id")
    rejects = _rejects(blocking, "dm_orders", "object_id", _held(F.col("reason"), "order"))
    return Load(with_orders(target, accepted), rejects, _cursor(accepted, "staged_id", cursor))


def load_orders_apart(
    staged: DataFrame, users: DataFrame, restaurants: DataFrame, timestamps: DataFrame,
    target: DataFrame | None = None, cursor: int = NO_CURSOR, waiting: DataFrame | None = None,
) -> Load:
    """dm_orders as by ``load_orders``, but an order that does not resolve waits alone.

    ``waiting`` has the rejected rows of the run before; its orders are tried again with their current
    payload. Cursor = the largest staged id seen."""
    batch = orders_above(staged, cursor)
    if waiting is not None:
        again = waiting.where(F.col("table") == "dm_orders").select(F.col("record").alias("object_id")).distinct()
        earlier = orders_above(staged).where(F.col("staged_id") <= cursor)
        batch = batch.unionByName(earlier.join(again, "object_id", "left_semi"))
    resolved = written(order_resolution(batch, users, restaurants, timestamps), "resolved-orders")
    rejects = _rejects(resolved.where(F.col("reason").isNotNull()), "dm_orders", "object_id", F.col("reason"))
    return Load(with_orders(target, resolved.where(F.col("reason").isNull())), rejects, _cursor(resolved, "staged_id", cursor))


def with_orders(target: DataFrame | None, accepted: DataFrame) -> DataFrame:
    """dm_orders with accepted orders: known ones take the status of the last, new ones are inserted."""
    rows = accepted.select("staged_id", "order_key", "order_status", "restaurant_id", "user_id", "ts",
                           F.lit(None).cast("string").alias("courier_id"))
    if target is None:
        return next_ids(one_per_order(rows), None, ["staged_id"]).select(*S.DM_ORDERS)
    status = rows.groupBy("order_key").agg(F.max_by("order_status", "staged_id").alias("order_status"))
    refreshed = update_from(target.select(*S.DM_ORDERS), status, ["order_key"], ["order_status"])
    new = next_ids(insert_missing(target, one_per_order(rows), ["order_key"]), target, ["staged_id"])
    return refreshed.unionByName(new.select(*S.DM_ORDERS))


def load_couriers(courier_feed: DataFrame, target: DataFrame | None = None) -> Load:
    """dm_couriers: every fetch run upserts its couriers' names in run order; never deletes.
    Per courier: the name of the latest run holding it (largest row_offset within the run)."""
    runs = staged_runs(courier_feed, "_id")
    p = parse("body", S.COURIER_RECORD)
    recs = runs.select("fetch_ts", "staged_pos", F.col("_id").alias("courier_id"), p["name"].alias("courier_name"))
    order = F.struct("fetch_ts", "staged_pos")
    per = recs.groupBy("courier_id").agg(
        F.max_by("courier_name", order).alias("courier_name"),
        F.min(order).alias("_first"),
    ).select("courier_id", "courier_name", F.col("_first.fetch_ts").alias("_f1"), F.col("_first.staged_pos").alias("_f2"))
    if target is None:
        table = next_ids(per, None, ["_f1", "_f2", "courier_id"]).select(*S.DM_COURIERS)
    else:
        refreshed = update_from(target.select(*S.DM_COURIERS), per, ["courier_id"], ["courier_name"])
        new = next_ids(insert_missing(target, per, ["courier_id"]), target, ["_f1", "_f2", "courier_id"])
        table = refreshed.unionByName(new.select(*S.DM_COURIERS))
    empty = courier_feed.sparkSession.createDataFrame([], "table string, record string, reason string")
    return Load(table, empty, courier_feed.agg(F.lit(None).cast("long").alias("last_id")))


# ----------------------------------------------------------------------------- facts

def judged_lines(events: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The product lines of payment events with their event's ``status``: 'accepted', 'unknown_order' or
    'unknown_product'. An event without lines, or for an unknown order, has one row without a line.

    The product test is all-or-nothing per event. Lines are sorted by order and event to meet its verdict, so one
    pass over the events gives both verdicts and lines."""
    ev = known(events, "order_key", orders, "order_key", "_order_ok")
    ev = ev.withColumn("lines", F.when(F.col("_order_ok"), F.col("lines")))
    lines = known(payment_lines(ev, "_order_ok"), "product_id", products, "product_id", "_product_ok")
    passes = F.col("_product_ok") | F.col("position").isNull()
    status = (
        F.when(~F.col("_order_ok"), F.lit("unknown_order"))
        .when(F.bool_and(passes).over(Window.partitionBy("order_key", "event_id")), F.lit("accepted"))
        .otherwise(F.lit("unknown_product"))
    )
    return lines.select("event_id", "position", "order_key", "product_id", "quantity", "price", "product_cost",
                        "bonus_payment", "bonus_grant", status.alias("status"))


def events_and_lines(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of judged lines: every event with its status, and the lines of accepted events."""
    events = judged.where(F.coalesce("position", F.lit(0)) == 0).select("event_id", "order_key", "status")
    return events, judged.where((F.col("status") == "accepted") & F.col("position").isNotNull()).drop("status")


def classify_payments(events: DataFrame, orders: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Payment events with their ``status``, and the lines of accepted ones; see ``judged_lines``."""
    return events_and_lines(judged_lines(events, orders, products))


def load_product_sales(
    events: DataFrame, orders: DataFrame, products: DataFrame,
    target: DataFrame | None = None, cursor: int = NO_CURSOR,
) -> Load:
    """fct_product_sales: one row per (order, product) from payment events above the cursor.

    An event for an unknown order is skipped and reported; an event naming any unknown product
    gives no rows. A repeated (order, product) keeps the line last by (event id, position),
    overwriting, not summing. Cursor = largest accepted event id (events without lines count)."""
    return load_judged_sales(written(judged_lines(payment_events(events, cursor), orders, products), "judged-lines"), target, cursor)


def load_judged_sales(judged: DataFrame, target: DataFrame | None = None, cursor: int = NO_CURSOR) -> Load:
    """``load_product_sales`` of stored ``judged_lines``."""
    ev, lines = events_and_lines(judged)
    facts = lines.select(
        "event_id", "position", "order_key", "product_id", F.col("quantity").alias("count"), "price",
        F.col("product_cost").alias("total_sum"), "bonus_payment", "bonus_grant",
    )
    last = facts.groupBy("order_key", "product_id").agg(
        F.max_by(F.struct("count", "price", "total_sum", "bonus_payment", "bonus_grant"),
                 F.struct("event_id", "position")).alias("v"),
        F.max(F.struct("event_id", "position")).alias("_seq"),
    ).select("order_key", "product_id", "v.*", F.col("_seq.event_id").alias("_e"), F.col("_seq.position").alias("_p"))
    last = written(last, "last-lines")
    value_cols = ["count", "price", "total_sum", "bonus_payment", "bonus_grant"]
    if target is None:
        table = next_ids(last, None, ["_e", "_p"]).select(*S.FCT_PRODUCT_SALES)
    else:
        refreshed = update_from(target.select(*S.FCT_PRODUCT_SALES), last, ["order_key", "product_id"], value_cols)
        new = next_ids(insert_missing(target, last, ["order_key", "product_id"]), target, ["_e", "_p"])
        table = refreshed.unionByName(new.select(*S.FCT_PRODUCT_SALES))
    accepted = ev.where(F.col("status") == "accepted")
    rejects = _rejects(ev.where(F.col("status") != "accepted"), "fct_product_sales", "event_id", F.col("status"))
    return Load(table, rejects, _cursor(accepted, "event_id", cursor))


def classify_deliveries(delivery_feed: DataFrame, orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """Every fetch run staged (one record per delivery per run), parsed and classified; see
    ``classify_records``."""
    runs = staged_runs(delivery_feed, "delivery_id")
    return classify_records(runs.select("fetch_ts", "staged_pos", "delivery_id", "body"), orders, couriers)


def broken_constraints() -> dict[str, Column]:
    """What the delivery fact does not take: a rate missing or outside 1-5, an explicit null tip, and a
    delivery time that is missing or unreadable."""
    return {
        "bad_rate": ~F.coalesce(F.col("rate").between(*RATE_RANGE), F.lit(False)),
        "bad_tip": F.col("tip_state") == "null",
        "bad_time": F.col("delivery_ts").isNull(),
    }


def classify_records(recs: DataFrame, orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """Staged delivery records ``(fetch_ts, staged_pos, delivery_id, body)`` parsed and classified:
    ``status`` is 'unknown_order', else 'unknown_courier', else 'accepted'; ``run_failed`` marks
    runs where an accepted record breaks one of ``broken_constraints``, which fail as a whole.

    Judged records are written once. There is one verdict per run, so those are broadcast: joined by the run,
    all records of a run would meet in one task."""
    f = delivery_fields("body", F.col("p"))
    recs = recs.select("fetch_ts", "staged_pos", "delivery_id", "body", once(parse("body", S.DELIVERY_RECORD)).alias("p"))
    recs = recs.select("fetch_ts", "staged_pos", "delivery_id", "body", *[v.alias(k) for k, v in f.items() if k != "delivery_id"])
    recs = known(recs, "order_id", orders, "order_key", "_o")
    recs = known(recs, "courier_id", couriers, "courier_id", "_c")
    status = F.when(~F.col("_o"), F.lit("unknown_order")).when(~F.col("_c"), F.lit("unknown_courier")).otherwise(F.lit("accepted"))
    recs = written(recs.withColumn("status", status).drop("_o", "_c"), "judged-records")
    broken = reduce(Column.__or__, broken_constraints().values()) & (F.col("status") == "accepted")
    verdict = recs.groupBy("fetch_ts").agg(F.bool_or(broken).alias("run_failed"))
    return recs.join(F.broadcast(verdict), "fetch_ts")


def accepted_deliveries(classified: DataFrame) -> DataFrame:
    return classified.where((F.col("status") == "accepted") & ~F.col("run_failed"))


def load_deliveries(classified: DataFrame, target: DataFrame | None = None) -> Load:
    """fct_deliveries: new deliveries insert order, courier, rate, tip, time and load time;
    a known delivery updates only rate, tip and time. Records apply in (fetch run, staged) order."""
    good = accepted_deliveries(classified)
    order = F.struct("fetch_ts", "staged_pos")
    per = good.groupBy("delivery_id").agg(
        F.min_by(F.struct(F.col("order_id").alias("order_key"), "courier_id", F.col("fetch_ts").alias("load_ts")), order).alias("first"),
        F.max_by(F.struct("rate", "tip_sum", "delivery_ts"), order).alias("last"),
    ).select("delivery_id", "first.order_key", "first.courier_id", "last.rate", "last.tip_sum",
             "last.delivery_ts", "first.load_ts")
    if target is None:
        table = per.select(*S.FCT_DELIVERIES)
    else:
        table = upsert(target.select(*S.FCT_DELIVERIES), per, ["delivery_id"], keep=["order_key", "courier_id", "load_ts"])
    rejects = _union([
        _rejects(classified.where(F.col("status") != "accepted"), "fct_deliveries",
                 F.concat_ws("/", F.col("fetch_ts").cast("string"), "delivery_id"), F.col("status")),
        _rejects(classified.where((F.col("status") == "accepted") & F.col("run_failed")), "fct_deliveries",
                 F.concat_ws("/", F.col("fetch_ts").cast("string"), "delivery_id"), "run failed a constraint; not loaded"),
    ])
    return Load(table, rejects, classified.agg(F.lit(None).cast("long").alias("last_id")))


def couriers_of_orders(orders: DataFrame, classified: DataFrame) -> DataFrame:
    """One row per order: the courier of its last accepted delivery record by (run, staged
    position), even when that record only updated a delivery whose fact keeps the old courier."""
    good = accepted_deliveries(classified)
    last = good.groupBy(F.col("order_id").alias("order_key")).agg(
        F.max_by("courier_id", F.struct("fetch_ts", "staged_pos")).alias("courier_id"))
    return orders.select("order_key").join(last, "order_key", "left")


def set_order_couriers(dm_orders: DataFrame, order_couriers: DataFrame) -> DataFrame:
    """Update ``courier_id`` of dm_orders in place (adding the column if absent); never inserts."""
    t = add_column(dm_orders, "courier_id", "string")
    changes = order_couriers.where(F.col("courier_id").isNotNull())
    return update_from(t, changes, ["order_key"], ["courier_id"])

