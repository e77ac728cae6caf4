"""Reports over the document history: changed fields, menu and charged prices, returning customers, order
durations, baskets.

Like the functions of ``jobs``, each reads the raw tables below ``base``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import schemas as S
from tallyhouse.functions.extjson import canonical_json, normalize_extended_json, object_fields, parse
from tallyhouse.functions.money import amount
from tallyhouse.functions.timefmt import parse_seconds
from tallyhouse.operators.ranking import latest_documents
from tallyhouse.sources.tables import Sources
from tallyhouse.storage import written


def document_changes(spark: SparkSession, base: str) -> DataFrame:
    """What each new version of a user, restaurant or order document changed, from the second version on.

    Versions are a document's different rows by (``update_ts``, ``doc``). Top-level fields are compared by
    value, so a version that only orders its keys anew, or writes 450 as 450.0, has no changed fields. The
    field ``update_ts`` always differs and is left out. Text that is no JSON object has no fields."""
    src = Sources(spark, base)
    tables = {"users": src.user_docs, "restaurants": src.restaurant_docs, "orders": src.order_docs}
    versions = reduce(DataFrame.unionByName, [
        docs.select(F.lit(name).alias("collection"), "object_id", "update_ts", "doc") for name, docs in tables.items()
    ]).distinct()
    order = Window.partitionBy("collection", "object_id").orderBy("update_ts", "doc")
    pairs = versions.select(
        "collection", "object_id", "update_ts", F.row_number().over(order).alias("version"), "doc", F.lag("doc").over(order).alias("old_doc"),
    ).where("version > 1")
    fields = {
        name: F.map_filter(F.coalesce(object_fields(normalize_extended_json(doc)), F.create_map().cast("map<string, variant>")),
                           lambda key, value: key != "update_ts")
        for name, doc in (("old", "old_doc"), ("new", "doc"))
    }
    # The documents are parsed once, before the comparisons name their fields again and again.
    read = pairs.select("collection", "object_id", "version", "update_ts", F.explode(F.array(F.struct(*[f.alias(name) for name, f in fields.items()]))).alias("f"))
    names = F.array_union(F.map_keys("f.old"), F.map_keys("f.new"))
    changed = F.filter(names, lambda name: ~canonical_json(F.col("f.old")[name]).eqNullSafe(canonical_json(F.col("f.new")[name])))
    values = [
        canonical_json(F.map_filter(f"f.{side}", lambda name, value: F.array_contains("changed_fields", name))).alias(f"{side}_values")
        for side in ("old", "new")
    ]
    return read.withColumn("changed_fields", F.array_sort(changed)).select("collection", "object_id", "version", "update_ts", "changed_fields", *values)


def menu_price_history(spark: SparkSession, base: str) -> DataFrame:
    """Every price change of a menu item between versions of its restaurant's document.

    Of several rows with one ``update_ts`` the largest document counts, and of several entries for an
    item the first with a valid price. Versions without a price for the item are passed over."""
    docs = Sources(spark, base).restaurant_docs
    versions = docs.groupBy("object_id", "update_ts").agg(F.max("doc").alias("doc"))
    items = versions.select("object_id", "update_ts", F.posexplode(parse(normalize_extended_json("doc"), S.RESTAURANT_DOC)["menu"]).alias("at", "m"))
    prices = items.select(
        "object_id", "update_ts", "at", F.col("m._id").alias("product_id"), F.col("m.name").alias("product_name"),
        F.col("m.price").try_cast("decimal(19,5)").alias("price"),
    ).where("product_id is not null and price >= 0")
    first = prices.groupBy("object_id", "product_id", "update_ts").agg(F.min_by(F.struct("product_name", "price"), "at").alias("v"))
    order = Window.partitionBy("object_id", "product_id").orderBy("update_ts")
    return first.select(
        F.col("object_id").alias("restaurant_id"), "product_id", "v.product_name",
        F.lag("update_ts").over(order).alias("previous_ts"), F.col("update_ts").alias("changed_ts"),
        F.lag("v.price").over(order).alias("old_price"), F.col("v.price").alias("new_price"),
    ).where("old_price <> new_price")


def customer_retention(spark: SparkSession, base: str) -> DataFrame:
    """Customers of each first-order month who order again in later months, with orders and money.

    Counts orders whose latest version is CLOSED and names a user and a date."""
    latest = latest_documents(Sources(spark, base).order_docs)
    order = latest.select(parse(normalize_extended_json("doc"), S.ORDER_DOC).alias("p")).where("p.final_status = 'CLOSED'")
    monthly = order.select(
        F.col("p.user.id").alias("user"), F.trunc(parse_seconds(F.col("p.date")), "month").alias("month"),
        F.coalesce(F.col("p.cost").try_cast("decimal(19,5)"), F.lit(0)).alias("cost"),
    ).where("user is not null and month is not null").groupBy("user", "month").agg(
        F.count("*").alias("orders"), F.sum("cost").alias("cost")
    )
    # A user has one row a month, so a user's window stays small whatever the number of orders.
    cohorts = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user")))
    since = F.months_between("month", "cohort_month").cast("int")
    table = cohorts.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("users"), F.sum("orders").alias("orders"), F.sum("cost").cast("decimal(29,5)").alias("order_sum")
    )
    return table.withColumn(
        "cohort_users", F.first("users").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    ).select("cohort_month", "months_since", "cohort_users", "users", "orders", "order_sum")


def order_status_durations(spark: SparkSession, base: str) -> DataFrame:
    """Minutes from an order's first OPEN version to its first CLOSED or CANCELLED one, per restaurant
    and day. Orders that end no later than they start are counted as misdated only."""
    versions = Sources(spark, base).order_docs.select("object_id", "update_ts", "doc", parse(normalize_extended_json("doc"), S.ORDER_DOC).alias("p"))
    status = F.col("p.final_status")
    orders = versions.groupBy("object_id").agg(
        F.min(F.when(status == "OPEN", F.struct("update_ts", "doc", F.col("p.restaurant.id").alias("restaurant_id"), F.col("p.date").alias("date")))).alias("start"),
        F.min(F.when(status.isin("CLOSED", "CANCELLED"), F.col("update_ts"))).alias("end"),
    ).select(
        "start.restaurant_id", F.to_date(parse_seconds(F.col("start.date"))).alias("order_day"),
        ((F.unix_micros(F.col("end").cast("timestamp")) - F.unix_micros(F.col("start.update_ts").cast("timestamp"))) / 60e6).alias("minutes"),
    ).where("restaurant_id is not null and order_day is not null and minutes is not null")
    dated = F.when(F.col("minutes") > 0, F.col("minutes"))
    return orders.groupBy("restaurant_id", "order_day").agg(
        F.count(dated).alias("orders"), F.count_if(F.col("minutes") <= 0).alias("misdated"),
        F.avg(dated).alias("avg_minutes"), F.median(dated).alias("median_minutes"), F.max(dated).alias("max_minutes"),
    )


def order_price_audit(spark: SparkSession, base: str) -> DataFrame:
    """Order items charged at another price than the restaurant's menu showed when the order was placed,
    or not on that menu at all.

    The menu in force is found by weeks: a menu is carried into every week up to its successor's, so an order
    looks at the few menus of its own week, and a busy restaurant's orders are spread over its weeks. Of several
    entries for a product the first with a valid price counts."""
    src = Sources(spark, base)
    latest = latest_documents(src.order_docs).select("object_id", normalize_extended_json("doc").alias("doc"))
    order = parse("doc", S.ORDER_DOC)
    orders = written(latest.select(
        F.col("object_id").alias("order_id"), order["restaurant"]["id"].alias("restaurant_id"),
        parse_seconds(order["date"]).alias("ts"), order["order_items"].alias("items"),
    ).where("restaurant_id is not null and ts is not null"), "dated-orders")

    versions = src.restaurant_docs.groupBy(F.col("object_id").alias("restaurant_id"), F.col("update_ts").alias("menu_ts")).agg(F.max("doc").alias("doc"))
    until = F.lead("menu_ts").over(Window.partitionBy("restaurant_id").orderBy("menu_ts"))
    spans = versions.select("restaurant_id", "menu_ts").withColumn("until", until)
    last = orders.agg(F.max("ts")).first()[0]
    if last is None:
        last = dt.datetime(1970, 1, 1)
    weeks = F.sequence(_week("menu_ts"), F.greatest(_week("menu_ts"), _week(F.coalesce("until", F.lit(str(last)).cast("timestamp_ntz")))))
    carried = spans.select("restaurant_id", "menu_ts", "until", F.explode(weeks).alias("week"))
    placed = orders.withColumn("week", _week("ts")).join(carried, ["restaurant_id", "week"]).where("menu_ts <= ts and (until is null or ts < until)")

    menu = versions.select("restaurant_id", "menu_ts", F.posexplode(parse(normalize_extended_json("doc"), S.RESTAURANT_DOC)["menu"]).alias("at", "m"))
    prices = menu.select("restaurant_id", "menu_ts", "at", F.col("m._id").alias("product_id"), amount(F.col("m.price")).alias("price")).where(
        "product_id is not null and price >= 0"
    ).groupBy("restaurant_id", "menu_ts", "product_id").agg(F.min_by("price", "at").alias("menu_price"))
    items = placed.select("order_id", "restaurant_id", "menu_ts", F.posexplode("items").alias("position", "i")).select(
        "order_id", "position", "restaurant_id", "menu_ts", F.col("i.id").alias("product_id"),
        F.col("i.quantity").try_cast("int").alias("quantity"), amount(F.col("i.price")).alias("charged_price"),
    ).where("product_id is not null and charged_price is not null")
    return items.join(prices, ["restaurant_id", "menu_ts", "product_id"], "left").where("menu_price is null or menu_price <> charged_price").select(
        "order_id", "position", "restaurant_id", "product_id", "quantity", "charged_price", "menu_price",
        ((F.col("charged_price") - F.col("menu_price")) * F.col("quantity")).cast("decimal(19,5)").alias("overcharge"),
    )


def _week(ts: str | Column) -> Column:
    return F.floor(F.unix_date(F.to_date(ts)) / 7)


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products found in the same closed orders of a restaurant, with how much more often than chance.

    Pairs are formed inside an order, from its distinct products, and added up before they are shuffled."""
    latest = latest_documents(Sources(spark, base).order_docs)
    order = latest.select(parse(normalize_extended_json("doc"), S.ORDER_DOC).alias("p")).where("p.final_status = 'CLOSED'")
    products = F.array_sort(F.array_distinct(F.filter(F.col("p.order_items.id"), lambda product: product.isNotNull())))
    baskets = written(order.select(F.col("p.restaurant.id").alias("restaurant_id"), products.alias("products")).where(
        "restaurant_id is not null and size(products) > 0"
    ), "baskets")
    later = F.transform("products", lambda a, at: F.transform(F.slice("products", at + 2, F.size("products")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    pairs = baskets.select("restaurant_id", F.explode(F.flatten(later)).alias("pair")).groupBy(
        "restaurant_id", F.col("pair.a").alias("product_a"), F.col("pair.b").alias("product_b")
    ).agg(F.count("*").alias("orders_together"))
    single = written(baskets.select("restaurant_id", F.explode("products").alias("product")).groupBy("restaurant_id", "product").agg(
        F.count("*").alias("orders")), "product-orders")
    totals = baskets.groupBy("restaurant_id").agg(F.count("*").alias("n"))
    for side in "ab":
        pairs = pairs.join(single.select("restaurant_id", F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")),
                           ["restaurant_id", f"product_{side}"])
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.join(totals, "restaurant_id").select(
        "restaurant_id", "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * F.col("n") / chance).alias("lift"),
    )
