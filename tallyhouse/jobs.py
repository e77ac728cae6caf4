"""Jobs: each function reads the raw tables below ``base`` and returns the result DataFrame.

These are the entry points a scheduler or a notebook calls: ``job(spark, base)``. Parameters
that a run fixes (an instant, a cut, a cursor) are keyword arguments with the business defaults.
"""

from __future__ import annotations

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import schemas as S
from tallyhouse.functions.extjson import has_key, normalize_extended_json, parse
from tallyhouse.functions.money import amount
from tallyhouse.functions.timefmt import format_seconds, parse_seconds, within_lookback
from tallyhouse.operators import checks as CH
from tallyhouse.operators import cursor as CU
from tallyhouse.operators import keys as K
from tallyhouse.operators import merge as MG
from tallyhouse.operators import ranking as R
from tallyhouse.operators import resolve as RS
from tallyhouse.plans import detail as D
from tallyhouse.plans import staging as ST
from tallyhouse.plans import marts as M
from tallyhouse.plans.gated import load_runs
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.tables import Sources
from tallyhouse.storage import shared_folder, written


def _wh(spark: SparkSession, base: str, numbered: bool = False) -> Warehouse:
    return Warehouse(Sources(spark, base), numbered=numbered)


def _store(spark: SparkSession, name: str, table: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write a table below ``out_dir``, or below a new folder, and return it as stored."""
    path = f"{(out_dir or _run_folder(spark, name.split('/')[-1])).rstrip('/')}/{name}"
    table.write.parquet(path)
    return spark.read.parquet(path)


def _store_load(spark: SparkSession, name: str, load: D.Load, out_dir: str | None = None, cursor: bool = True) -> DataFrame:
    """Write a loader's table, then the rows it held or rejected, and its cursor last, so that a crash
    before the cursor leaves the earlier one in charge. Returns the table as stored."""
    folder = out_dir or _run_folder(spark, name)
    table = _store(spark, f"dds/{name}", load.table, folder)
    _store(spark, "dds/rejected_rows", load.rejects, folder)
    if cursor:
        _store(spark, "dds/srv_wf_settings", load.cursor.select(F.lit(name).alias("workflow_key"), "last_id"), folder)
    return table


# ----------------------------------------------------------------------------- marts

def settlement_report(spark: SparkSession, base: str, prior: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Daily restaurant settlement over closed orders, upserted over the ``prior`` mart and stored."""
    return _store(spark, "cdm/dm_settlement_report", M.refresh_settlement(prior, _wh(spark, base).settlement()), out_dir)


def courier_ledger(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Monthly courier ledger, rebuilt in full, stored, and returned in order: a stored table has none."""
    return _store(spark, "cdm/dm_courier_ledger", _wh(spark, base).ledger(), out_dir).orderBy(*M.LEDGER_ORDER)


def daily_restaurant_sales(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, base).daily_sales()


def courier_month_stats(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, base).courier_stats().drop("courier_name")


def courier_payout_tiers(spark: SparkSession, base: str) -> DataFrame:
    return M.courier_payout_tiers(_wh(spark, base).courier_stats())


def sales_star(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, base).sales_star()


def delivery_star(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, base).delivery_star()


def settlement_upsert_over_prior(spark: SparkSession, base: str, cut: str = "2026-02-01 00:00:00") -> DataFrame:
    """Refresh a settlement mart built from the sources as they stood at ``cut``: recomputed
    days take the new numbers, stale days and old restaurant names stay."""
    src = Sources(spark, base)
    edge = F.lit(cut).cast("timestamp_ntz")

    class AsOfCut(Sources):
        def __getattr__(self, name):
            df = getattr(src, name)
            if name in ("order_docs", "restaurant_docs", "user_docs"):
                return df.where(F.col("update_ts") <= edge)
            if name == "bonus_outbox":
                return df.where(F.col("event_ts") <= edge)
            return df

    prior = Warehouse(AsOfCut(spark, base)).settlement()
    current = Warehouse(src).settlement()
    return M.refresh_settlement(prior, current)


# ----------------------------------------------------------------------------- detail layer

def dim_users(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    return _store_load(spark, "dm_users", _wh(spark, base).dm_users, out_dir)


def dim_restaurants(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    return _store_load(spark, "dm_restaurants", _wh(spark, base).dm_restaurants, out_dir)


def dim_products(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    return _store_load(spark, "dm_products", _wh(spark, base).dm_products, out_dir)


def dim_timestamps(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    return _store_load(spark, "dm_timestamps", _wh(spark, base).dm_timestamps, out_dir)


def dim_orders(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    return _store_load(spark, "dm_orders", _wh(spark, base, numbered=True).dm_orders, out_dir)


def dim_couriers(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    return _store(spark, "dds/dm_couriers", _wh(spark, base).dm_couriers.table, out_dir)


def fact_product_sales(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    return _store_load(spark, "fct_product_sales", _wh(spark, base).sales, out_dir)


def fact_deliveries(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    return _store_load(spark, "fct_deliveries", _wh(spark, base).deliveries, out_dir, cursor=False)


def gated_delivery_load(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load the delivery fetches one by one; a fetch that breaks a constraint of the fact leaves table and
    cursor as they were. Returns the log of loads."""
    return load_runs(_wh(spark, base).classified_deliveries, out_dir or _run_folder(spark, "gated-deliveries"))


def orders_with_courier(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    return _store(spark, "dds/order_couriers", _wh(spark, base).order_couriers, out_dir)


def _run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run below the session's shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def warehouse_end_to_end(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load every source through staging and the detail layer into both marts; returns row counts."""
    return _wh(spark, base, numbered=True).write_all(out_dir or _run_folder(spark, "warehouse"))


def detail_layer_refresh(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load the five dimensions and the sales fact from staging, timestamps before orders."""
    wh = _wh(spark, base, numbered=True)
    return wh.write(out_dir or _run_folder(spark, "detail"), {**wh.staging_tables(), **wh.detail_tables()})


def load_dimensions(sources: Sources, stored: str | None, out_dir: str, orders_apart: bool = False) -> dict[str, DataFrame]:
    """One run of the five dimension loaders over the documents of ``sources``.

    ``stored`` is the folder that the run before wrote; None starts from nothing. Documents are staged
    onto what is staged there, and each loader takes the staged rows above its stored cursor into its
    stored table, so ids stay and a run without new documents changes nothing. Everything is written
    to the new folder ``out_dir``: tables, then held and rejected rows, then the cursors. With
    ``orders_apart`` an order that does not resolve waits alone instead of holding all later ones."""
    spark = sources.spark

    def earlier(name: str) -> DataFrame | None:
        return None if stored is None else spark.read.parquet(f"{stored}/{name}")

    cursors = earlier("dds/srv_wf_settings")
    staged = {
        kind: _store(spark, f"stg/ordersystem_{kind}", ST.stage_documents(docs, earlier(f"stg/ordersystem_{kind}")), out_dir)
        for kind, docs in (("users", sources.user_docs), ("restaurants", sources.restaurant_docs), ("orders", sources.order_docs))
    }
    tables: dict[str, DataFrame] = {}
    loads: dict[str, D.Load] = {}

    def load(name: str, loader, rows: DataFrame, *lookups: DataFrame) -> None:
        loads[name] = loader(rows, *lookups, target=earlier(f"dds/{name}"), cursor=CU.read_cursor(cursors, name))
        tables[name] = _store(spark, f"dds/{name}", loads[name].table, out_dir)

    load("dm_users", D.load_users, staged["users"])
    load("dm_restaurants", D.load_restaurants, staged["restaurants"])
    load("dm_products", D.load_products, staged["restaurants"], tables["dm_restaurants"])
    orders = written(D.parse_staged_orders(staged["orders"]), "parsed-orders")
    load("dm_timestamps", D.load_timestamps, orders)
    load_orders = partial(D.load_orders_apart, waiting=earlier("dds/rejected_rows")) if orders_apart else D.load_orders
    load("dm_orders", load_orders, orders, tables["dm_users"], tables["dm_restaurants"], tables["dm_timestamps"])
    rejects = [each.rejects for each in loads.values()]
    _store(spark, "dds/rejected_rows", reduce(DataFrame.unionByName, rejects), out_dir)
    marks = [each.cursor.select(F.lit(name).alias("workflow_key"), "last_id") for name, each in loads.items()]
    _store(spark, "dds/srv_wf_settings", reduce(DataFrame.unionByName, marks), out_dir)
    return tables


def load_warehouse(sources: Sources, stored: str | None, out_dir: str) -> dict[str, DataFrame]:
    """One run of the whole warehouse over what has arrived: dimensions, facts and marts.

    ``stored`` is the folder that the run before wrote, or None. Facts are updated from the payment events
    above the stored cursor and from the run's own delivery fetches. The settlement is computed again only
    for restaurants and days that the run touches, and upserted; the courier ledger is replaced."""
    spark = sources.spark

    def earlier(name: str) -> DataFrame | None:
        return None if stored is None else spark.read.parquet(f"{stored}/{name}")

    tables = load_dimensions(sources, stored, out_dir, orders_apart=True)
    orders, products, restaurants = tables["dm_orders"], tables["dm_products"], tables["dm_restaurants"]
    couriers = _store(spark, "dds/dm_couriers", D.load_couriers(sources.courier_feed, earlier("dds/dm_couriers")).table, out_dir)

    events = _store(spark, "stg/bonussystem_events", ST.stage_events(sources.bonus_outbox, earlier("stg/bonussystem_events")).table, out_dir)
    mark = CU.read_cursor(earlier("dds/srv_wf_settings"), "fct_product_sales")
    sales_load = D.load_product_sales(events, orders, products, earlier("dds/fct_product_sales"), mark)
    sales = _store(spark, "dds/fct_product_sales", sales_load.table, out_dir)

    judged = _store(spark, "stg/classified_deliveries", D.classify_deliveries(sources.delivery_feed, orders, couriers), out_dir)
    deliveries_load = D.load_deliveries(judged, earlier("dds/fct_deliveries"))
    deliveries = _store(spark, "dds/fct_deliveries", deliveries_load.table, out_dir)
    last = D.couriers_of_orders(orders, judged).where("courier_id is not null")
    order_couriers = _store(spark, "dds/order_couriers", MG.upsert(earlier("dds/order_couriers"), last, ["order_key"]), out_dir)

    counted, prior = orders, earlier("cdm/dm_settlement_report")
    if stored is not None:
        days = M.changed_days(sales, orders, earlier("dds/fct_product_sales"), earlier("dds/dm_orders"))
        in_day = (orders["restaurant_id"] == days["restaurant_id"]) & (F.to_date(orders["ts"]) == days["day"])
        counted = orders.join(days, in_day, "left_semi")
    settlement = M.refresh_settlement(prior, M.settlement_report(sales, counted, restaurants))
    stats = M.courier_month_stats(sales, orders.drop("courier_id"), order_couriers, couriers, deliveries)
    tables |= {
        "dm_couriers": couriers, "fct_product_sales": sales, "fct_deliveries": deliveries,
        "dm_settlement_report": _store(spark, "cdm/dm_settlement_report", settlement, out_dir),
        "dm_courier_ledger": _store(spark, "cdm/dm_courier_ledger", M.courier_ledger(stats), out_dir),
    }
    sales_load.rejects.unionByName(deliveries_load.rejects).write.mode("append").parquet(f"{out_dir}/dds/rejected_rows")
    cursor = sales_load.cursor.select(F.lit("fct_product_sales").alias("workflow_key"), "last_id")
    cursor.write.mode("append").parquet(f"{out_dir}/dds/srv_wf_settings")
    return tables


class _Arrived(Sources):
    """What had arrived by ``cut``, or what came later. The outbox is cut at one id, as it is read in order."""

    def __init__(self, spark: SparkSession, base: str, cut: str, first: bool):
        super().__init__(spark, base)
        self.cut, self.first = F.lit(cut).cast("timestamp_ntz"), first

    def __getattr__(self, name: str) -> DataFrame:
        rows = super().__getattr__(name)
        if name == "bonus_outbox":
            late = rows.where(F.col("event_ts") > self.cut).agg(F.min("id")).first()[0]
            before = F.lit(True) if late is None else F.col("id") < late
        else:
            before = F.col("fetch_ts" if name.endswith("_feed") else "update_ts") <= self.cut
        return rows.where(before if self.first else ~before)


def warehouse_second_run(spark: SparkSession, base: str, cut: str = "2026-01-01 00:00:00", out_dir: str | None = None) -> DataFrame:
    """Load the warehouse twice: from what had arrived by ``cut``, then from the stored tables and cursors
    with the rest. Returns every row of the facts and marts with its amount."""
    root = out_dir or _run_folder(spark, "two-warehouse-runs")
    load_warehouse(_Arrived(spark, base, cut, True), None, f"{root}/run1")
    tables = load_warehouse(_Arrived(spark, base, cut, False), f"{root}/run1", f"{root}/run2")
    month = F.format_string("%04d-%02d", "settlement_year", "settlement_month")
    shown = {
        "fct_product_sales": (("order_key", "product_id"), "total_sum"), "fct_deliveries": (("delivery_id",), "tip_sum"),
        "dm_settlement_report": (("restaurant_id", F.date_format("settlement_date", "yyyy-MM-dd")), "restaurant_reward_sum"),
        "dm_courier_ledger": (("courier_id", month), "courier_reward_sum"),
    }
    return reduce(DataFrame.unionByName, [
        tables[name].select(F.lit(name).alias("table_name"), F.concat_ws("/", *key).alias("record_key"), F.col(amount).cast("decimal(19,5)").alias("amount"))
        for name, (key, amount) in shown.items()
    ])


def detail_second_run(spark: SparkSession, base: str, cut: str = "2026-01-01 00:00:00", out_dir: str | None = None) -> DataFrame:
    """Load the five dimensions twice: first from the documents up to ``cut``, then from the stored
    tables and cursors with the rest. Returns every row with the run that inserted it."""
    root = out_dir or _run_folder(spark, "two-runs")
    first = load_dimensions(_Arrived(spark, base, cut, True), None, f"{root}/run1")
    second = load_dimensions(_Arrived(spark, base, cut, False), f"{root}/run1", f"{root}/run2")
    shown = {
        "dm_users": ("user_id", "user_name"), "dm_restaurants": ("restaurant_id", "restaurant_name"),
        "dm_products": ("product_id", "product_name"), "dm_timestamps": ("ts", None), "dm_orders": ("order_key", "order_status"),
    }
    parts = []
    for name, (key, label) in shown.items():
        record = format_seconds(F.col(key)) if key == "ts" else F.col(key)
        known = first[name].select("id", F.lit(1).alias("_run"))
        parts.append(second[name].join(known, "id", "left").select(
            F.lit(name).alias("table_name"), record.alias("record_key"),
            (F.col(label) if label else F.lit(None).cast("string")).alias("label"), F.coalesce("_run", F.lit(2)).alias("run"),
        ))
    return reduce(DataFrame.unionByName, parts)


def courier_layer_refresh(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stage the courier and delivery fetches, load dm_couriers and fct_deliveries, set couriers on orders."""
    wh = _wh(spark, base, numbered=True)
    return wh.write(out_dir or _run_folder(spark, "couriers"), wh.courier_tables(), with_cursors=False)


def rejected_rows_report(spark: SparkSession, base: str) -> DataFrame:
    """Every row held, skipped or quarantined by any detail loader, with table and reason."""
    return Warehouse(Sources(spark, base), stored=False).rejects()


# ----------------------------------------------------------------------------- staging

SPAN_END = "2026-04-01 00:00:00"


def stage_ranks(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    return _store(spark, "stg/bonussystem_ranks", ST.stage_ranks(Sources(spark, base).bonus_ranks), out_dir)


def stage_bonus_users(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    return _store(spark, "stg/bonussystem_users", ST.stage_bonus_users(Sources(spark, base).bonus_users), out_dir)


def stage_outbox_events(spark: SparkSession, base: str, staged: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Append the outbox events above the largest one in ``staged``, store the table and then the
    cursor, and return the appended events."""
    folder = out_dir or _run_folder(spark, "events")
    run = ST.stage_events(Sources(spark, base).bonus_outbox, staged)
    table = _store(spark, "stg/bonussystem_events", run.table, folder)
    _store(spark, "stg/srv_wf_settings", CU.cursor_row(spark, "bonussystem_events", run.cursor), folder)
    return table if staged is None else table.join(staged.select("id"), "id", "left_anti")


def _stage_recent(docs: DataFrame, as_of: str, days: int, cap: int) -> DataFrame:
    return ST.stage_documents(docs, None, as_of, days, cap)


def stage_user_documents(spark: SparkSession, base: str, as_of: str = SPAN_END, days: int = 8, cap: int = 10_000,
                         out_dir: str | None = None) -> DataFrame:
    return _store(spark, "stg/ordersystem_users", _stage_recent(Sources(spark, base).user_docs, as_of, days, cap), out_dir)


def stage_restaurant_documents(spark: SparkSession, base: str, as_of: str = SPAN_END, days: int = 8, cap: int = 10_000,
                         out_dir: str | None = None) -> DataFrame:
    return _store(spark, "stg/ordersystem_restaurants", _stage_recent(Sources(spark, base).restaurant_docs, as_of, days, cap), out_dir)


def stage_order_documents(spark: SparkSession, base: str, as_of: str = SPAN_END, days: int = 8, cap: int = 10_000,
                         out_dir: str | None = None) -> DataFrame:
    return _store(spark, "stg/ordersystem_orders", _stage_recent(Sources(spark, base).order_docs, as_of, days, cap), out_dir)


def stage_courier_records(spark: SparkSession, base: str, run: str | None = None, out_dir: str | None = None) -> DataFrame:
    return _store(spark, "stg/api_couriers", ST.stage_api_run(Sources(spark, base).courier_feed, "_id", run), out_dir)


def stage_delivery_records(spark: SparkSession, base: str, run: str | None = None, out_dir: str | None = None) -> DataFrame:
    return _store(spark, "stg/api_deliveries", ST.stage_api_run(Sources(spark, base).delivery_feed, "delivery_id", run), out_dir)


def normalize_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document version of the three collections as plain JSON text."""
    src = Sources(spark, base)
    parts = [
        getattr(src, table).select(F.lit(label).alias("collection"), "object_id", "update_ts",
                                   normalize_extended_json("doc").alias("value"))
        for label, table in (("users", "user_docs"), ("restaurants", "restaurant_docs"), ("orders", "order_docs"))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def recent_documents(spark: SparkSession, base: str, as_of: str = SPAN_END, days: int = 8, k: int = 10_000) -> DataFrame:
    return ST.recent_documents(Sources(spark, base).order_docs, as_of, days, k)


def staging_runs_replay(spark: SparkSession, base: str, first_run: str = "2025-10-02 00:00:00",
                        last_run: str = SPAN_END, days: int = 8, cap: int = 10_000) -> DataFrame:
    return ST.replay_daily_staging(Sources(spark, base).order_docs, first_run, last_run, days, cap)


# ----------------------------------------------------------------------------- merges and keys

def _delivery_records(feed: DataFrame) -> DataFrame:
    f = D.delivery_fields("body")
    return feed.select("fetch_ts", "row_offset", "body", *[v.alias(k) for k, v in f.items()]).where(
        F.col("delivery_id").isNotNull())


def merge_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Every delivery record applied as a full upsert on delivery_id in (fetch_ts, row_offset)
    order: the last record's fields win, even NULLs; the first fetch time is kept."""
    recs = _delivery_records(Sources(spark, base).delivery_feed).select(
        "delivery_id", "fetch_ts", "row_offset", "order_id", "courier_id", "rate",
        parse("body", S.DELIVERY_RECORD)["tip_sum"].try_cast("decimal(14,2)").alias("tip_sum"),
        F.col("delivery_ts_text").alias("delivery_ts"),
    )
    last = R.last_per_key(recs, ["delivery_id"], ["fetch_ts", "row_offset"])
    first = recs.groupBy("delivery_id").agg(F.min("fetch_ts").alias("first_fetch_ts"))
    return last.join(first, "delivery_id").select(
        "delivery_id", "order_id", "courier_id", "rate", "tip_sum", "delivery_ts", "first_fetch_ts")


def merge_partial_update(spark: SparkSession, base: str) -> DataFrame:
    """Upsert where only rate, tip and time change; order and courier keep their first values."""
    recs = _delivery_records(Sources(spark, base).delivery_feed).select(
        "delivery_id", "fetch_ts", "row_offset", "order_id", "courier_id", "rate", "tip_sum",
        F.col("delivery_ts_text").alias("delivery_ts"))
    merged = MG.partial_update(None, recs, ["delivery_id"], ["fetch_ts", "row_offset"], ["rate", "tip_sum", "delivery_ts"])
    counts = recs.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("records"))
    return merged.join(counts, "delivery_id").select(
        "delivery_id", "order_id", "courier_id", "rate", "tip_sum", "delivery_ts", "records")


def merge_insert_missing(spark: SparkSession, base: str) -> DataFrame:
    """Each user inserted once from its earliest version (smallest update_ts, then doc)."""
    docs = Sources(spark, base).user_docs
    p = parse(normalize_extended_json("doc"), S.USER_DOC)
    batch = docs.select("object_id", "update_ts", "doc", p["name"].alias("name"), p["login"].alias("login"))
    return MG.insert_missing(None, batch, ["object_id"], seq=["update_ts", "doc"]).select(
        "object_id", "name", "login", "update_ts")


def assign_surrogate_keys(spark: SparkSession, base: str, cut: str = "2026-02-01 00:00:00") -> DataFrame:
    """Dense ids for order documents: ids of documents first seen before ``cut`` stay 1..m, the
    rest continue from m+1, both in (first update_ts, object_id) order."""
    docs = Sources(spark, base).order_docs
    first = docs.groupBy("object_id").agg(F.min("update_ts").alias("first"))
    edge = F.lit(cut).cast("timestamp_ntz")
    existing = K.assign_dense_ids(first.where(F.col("first") < edge), ["first", "object_id"])
    new = K.next_ids(first.where(F.col("first") >= edge), existing, ["first", "object_id"])
    return existing.select("object_id", "id", F.lit(False).alias("is_new")).unionByName(
        new.select("object_id", "id", F.lit(True).alias("is_new")))


def last_per_key(spark: SparkSession, base: str) -> DataFrame:
    return R.latest_documents(Sources(spark, base).order_docs)


def first_per_key(spark: SparkSession, base: str) -> DataFrame:
    return R.earliest_documents(Sources(spark, base).user_docs)


# ----------------------------------------------------------------------------- checks

def _docs(src: Sources, table: str, schema: str) -> DataFrame:
    d = getattr(src, table)
    return d.select("object_id", "update_ts", parse(normalize_extended_json("doc"), schema).alias("p"))


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    """Required fields missing or null in any document version or delivery record."""
    src = Sources(spark, base)
    users = _docs(src, "user_docs", S.USER_DOC)
    rest = _docs(src, "restaurant_docs", S.RESTAURANT_DOC)
    orders = _docs(src, "order_docs", S.ORDER_DOC)
    items = rest.select("object_id", "update_ts", F.explode("p.menu").alias("m"))
    feed = src.delivery_feed
    dp = parse("body", S.DELIVERY_RECORD)
    dels = feed.select(dp["delivery_id"].alias("record"), F.col("fetch_ts").alias("at"), "body", dp.alias("p"))

    parts = [
        _null_rows(users, "user", "object_id", "update_ts", {f: F.col(f"p.{f}") for f in ("_id", "name", "login")}),
        _null_rows(rest, "restaurant", "object_id", "update_ts", {f: F.col(f"p.{f}") for f in ("_id", "name", "update_ts")}),
        _null_rows(items, "menu_item", "object_id", "update_ts", {f: F.col(f"m.{f}") for f in ("_id", "name", "price")}),
        _null_rows(orders, "order", "object_id", "update_ts", {
            "_id": F.col("p._id"), "date": F.col("p.date"), "final_status": F.col("p.final_status"),
            "restaurant.id": F.col("p.restaurant.id"), "user.id": F.col("p.user.id"), "update_ts": F.col("p.update_ts")}),
        _null_rows(dels, "delivery", "record", "at", {
            **{f: F.col(f"p.{f}") for f in ("delivery_id", "order_id", "courier_id", "rate", "delivery_ts")},
            "tip_sum": F.when(has_key("body", "tip_sum"), F.col("p.tip_sum")).otherwise(F.lit("absent")),
        }),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _null_rows(df: DataFrame, source: str, record: str, at: str, fields: dict) -> DataFrame:
    found = CH.nulls(df.select(F.col(record).alias("record"), F.col(at).alias("at"),
                               *[v.alias(f"_f{i}") for i, v in enumerate(fields.values())]),
                     {name: F.col(f"_f{i}") for i, name in enumerate(fields)}, ["record", "at"])
    return found.select(F.lit(source).alias("source"), "record", "at", "field")


def check_range(spark: SparkSession, base: str) -> DataFrame:
    """Ratings outside 1-5, negative prices and amounts, order years outside 2020-2499."""
    src = Sources(spark, base)
    feed = src.delivery_feed
    dp = parse("body", S.DELIVERY_RECORD)
    dels = feed.select(dp["delivery_id"].alias("record"), dp["rate"].alias("v"))
    rest = _docs(src, "restaurant_docs", S.RESTAURANT_DOC)
    items = rest.select(F.explode("p.menu").alias("m")).select(F.col("m._id").alias("record"), F.col("m.price").alias("v"))
    ev = D.payment_events(src.bonus_outbox)
    raw_lines = ev.select("event_id", F.explode("lines").alias("l")).select(
        F.concat_ws("/", F.col("event_id").cast("string"), F.col("l.product_id")).alias("record"), "l")
    orders = _docs(src, "order_docs", S.ORDER_DOC).select(F.col("p._id").alias("record"), F.col("p.date").alias("v"))
    lo, hi = D.YEAR_RANGE
    amounts = {
        field: (F.col(f"l.{field}"), F.col(f"l.{field}").try_cast("decimal(19,5)") >= 0)
        for field in ("quantity", "price", "product_cost", "bonus_payment", "bonus_grant")
    }
    found = {
        "delivery": (dels, {"rate": (F.col("v"), F.col("v").try_cast("int").between(1, 5))}),
        "menu_item": (items, {"price": (F.col("v"), F.col("v").try_cast("decimal(19,5)") >= 0)}),
        "payment_line": (raw_lines, amounts),
        "order": (orders, {"date": (F.col("v"), F.year(parse_seconds(F.col("v"))).between(lo, hi))}),
    }
    parts = [
        CH.out_of_range(rows, rules, ["record"]).select(F.lit(source).alias("source"), "record", "field", "value")
        for source, (rows, rules) in found.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    """Keys occurring more than once where the warehouse needs them unique."""
    src = Sources(spark, base)
    outbox = src.bonus_outbox
    ev = D.payment_events(outbox)
    lines = ev.select("event_id", F.explode("lines").alias("l")).select(
        F.concat(F.col("event_id").cast("string"), F.lit("/"), F.col("l.product_id")).alias("key"))
    latest = R.latest_documents(src.restaurant_docs)
    menus = latest.select("object_id", F.explode(parse(normalize_extended_json("doc"), S.RESTAURANT_DOC)["menu"]).alias("m")) \
        .select("object_id", F.col("m._id").alias("key")).distinct()
    dp = parse("body", S.DELIVERY_RECORD)
    fetch = src.delivery_feed.select(F.concat(F.col("fetch_ts").cast("string"), F.lit("/"), dp["delivery_id"]).alias("key"))
    parts = [
        ("outbox_id", outbox.select(F.col("id").cast("string").alias("key"))),
        ("event_line", lines),
        ("menu_product", menus.select("key")),
        ("fetch_delivery", fetch),
    ]
    out = None
    for rule, df in parts:
        d = CH.duplicates(df.where(F.col("key").isNotNull()), ["key"]).select(F.lit(rule).alias("rule"), "key", "occurrences")
        out = d if out is None else out.unionByName(d)
    return out


def check_foreign_key(spark: SparkSession, base: str) -> DataFrame:
    """References that point to nothing, per rule, child and missing value."""
    src = Sources(spark, base)
    users = src.user_docs.select(F.col("object_id").alias("k"))
    rests = src.restaurant_docs.select(F.col("object_id").alias("k"))
    orders_p = src.order_docs.select(F.col("object_id").alias("k"))
    rest = _docs(src, "restaurant_docs", S.RESTAURANT_DOC)
    products = rest.select(F.explode("p.menu").alias("m")).select(F.col("m._id").alias("k"))
    couriers = src.courier_feed.select(parse("body", S.COURIER_RECORD)["_id"].alias("k"))
    orders = _docs(src, "order_docs", S.ORDER_DOC)
    ev = D.payment_events(src.bonus_outbox)
    lines = ev.select("event_id", F.explode("lines").alias("l"))
    dp = parse("body", S.DELIVERY_RECORD)
    dels = src.delivery_feed.select(dp.alias("p"))
    rules = [
        ("order_user", orders.select(F.col("object_id").alias("child"), F.col("p.user.id").alias("ref")), users),
        ("order_restaurant", orders.select(F.col("object_id").alias("child"), F.col("p.restaurant.id").alias("ref")), rests),
        ("payment_order", ev.select(F.col("event_id").cast("string").alias("child"), F.col("order_key").alias("ref")), orders_p),
        ("payment_product", lines.select(F.col("event_id").cast("string").alias("child"), F.col("l.product_id").alias("ref")), products),
        ("bonus_user", src.bonus_users.select(F.col("id").cast("string").alias("child"), F.col("order_user_id").alias("ref")), users),
        ("delivery_order", dels.select(F.col("p.delivery_id").alias("child"), F.col("p.order_id").alias("ref")), orders_p),
        ("delivery_courier", dels.select(F.col("p.delivery_id").alias("child"), F.col("p.courier_id").alias("ref")), couriers),
    ]
    out = None
    for rule, child, parent in rules:
        o = CH.orphans(child, "ref", parent, "k").select(F.lit(rule).alias("rule"), "child", F.col("ref").alias("missing"))
        out = o if out is None else out.unionByName(o)
    return out.distinct()


def conform_schema(spark: SparkSession, base: str) -> DataFrame:
    """Raw delivery records cast to the delivery fact's types, with its defaults filled."""
    feed = Sources(spark, base).delivery_feed
    f = D.delivery_fields("body")
    return feed.select("fetch_ts", "row_offset", f["delivery_id"].alias("delivery_id"), f["order_id"].alias("order_id"),
                       f["courier_id"].alias("courier_id"), f["rate"].alias("rate"), f["tip_sum"].alias("tip_sum"),
                       f["delivery_ts"].alias("delivery_ts"), F.col("fetch_ts").alias("load_ts"))


def filter_event_type(spark: SparkSession, base: str, event_type: str = "bonus_transaction", cursor: int = -1) -> DataFrame:
    o = Sources(spark, base).bonus_outbox
    return o.where((F.col("event_type") == F.lit(event_type)) & (F.col("id") > F.lit(cursor))).select(
        "id", "event_ts", "event_type", "event_value")


def filter_closed_orders(spark: SparkSession, base: str) -> DataFrame:
    latest = R.latest_documents(Sources(spark, base).order_docs)
    status = parse("doc", "final_status string")["final_status"]
    return latest.where(status == F.lit(M.CLOSED)).select("object_id", "update_ts")


# ----------------------------------------------------------------------------- lookups

def _first_seen_keys(docs: DataFrame, name: str) -> DataFrame:
    first = docs.groupBy("object_id").agg(F.min("update_ts").alias("_first"))
    return K.assign_dense_ids(first, ["_first", "object_id"], id_col=name).drop("_first")


def _latest_orders(src: Sources) -> DataFrame:
    latest = R.latest_documents(src.order_docs)
    p = parse(normalize_extended_json("doc"), S.ORDER_DOC)
    return latest.select("object_id", "update_ts", p.alias("p"))


def lookup_keys(spark: SparkSession, base: str) -> DataFrame:
    """Each order's user and restaurant references replaced by surrogate keys (NULL if unknown)."""
    src = Sources(spark, base)
    users = _first_seen_keys(src.user_docs, "user_sk")
    rests = _first_seen_keys(src.restaurant_docs, "restaurant_sk")
    o = _latest_orders(src).select(F.col("object_id").alias("order_key"), F.col("p.user.id").alias("user_ref"),
                                   F.col("p.restaurant.id").alias("restaurant_ref"))
    o = RS.lookup(o, users, "user_ref", "object_id", {"user_sk": "user_sk"})
    o = RS.lookup(o, rests, "restaurant_ref", "object_id", {"restaurant_sk": "restaurant_sk"})
    return o.select("order_key", "user_ref", "user_sk", "restaurant_ref", "restaurant_sk")


def resolve_prefix(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Orders in arrival order up to the first whose user is unknown. That one and all later ones
    wait; they are stored as ``rejected_rows``, with the one that blocks marked."""
    src = Sources(spark, base)
    pos = _first_seen_keys(src.order_docs, "position")
    o = _latest_orders(src).select("object_id", F.col("p.user.id").alias("user_ref")).join(pos, "object_id")
    o = RS.known(o, "user_ref", src.user_docs, "object_id", "_ok")
    accepted, waiting = RS.accept_prefix(o, F.col("_ok"), "position")
    _store(spark, "rejected_rows", waiting.select(F.col("object_id").alias("order_key"), "position", "user_ref", F.col("_blocks").alias("blocks")), out_dir)
    return accepted.select(F.col("object_id").alias("order_key"), "position", "user_ref")


def resolve_or_skip(spark: SparkSession, base: str) -> DataFrame:
    """The latest delivery fetch split into accepted and skipped records (order tested first)."""
    src = Sources(spark, base)
    run = ST.fetch_run(src.delivery_feed)
    dp = parse("body", S.DELIVERY_RECORD)
    recs = run.select("row_offset", dp["delivery_id"].alias("delivery_id"), dp["order_id"].alias("order_id"),
                      dp["courier_id"].alias("courier_id"))
    return _classify_records(src, recs).select("row_offset", "delivery_id", "status")


def _classify_records(src: Sources, recs: DataFrame) -> DataFrame:
    couriers = src.courier_feed.select(parse("body", S.COURIER_RECORD)["_id"].alias("k"))
    recs = RS.known(recs, "order_id", src.order_docs, "object_id", "_o")
    recs = RS.known(recs, "courier_id", couriers, "k", "_c")
    status = F.when(~F.col("_o"), F.lit("unknown_order")).when(~F.col("_c"), F.lit("unknown_courier")).otherwise(F.lit("accepted"))
    return recs.withColumn("status", status).drop("_o", "_c")


def resolve_all_or_nothing(spark: SparkSession, base: str) -> DataFrame:
    """Per payment event: its lines, how many name an unknown product, and whether it is accepted."""
    src = Sources(spark, base)
    rest = _docs(src, "restaurant_docs", S.RESTAURANT_DOC)
    products = rest.select(F.explode("p.menu").alias("m")).select(F.col("m._id").alias("product_id")).distinct()
    ev = D.payment_events(src.bonus_outbox)
    lines = ev.select("event_id", F.explode("lines").alias("l")).select("event_id", F.col("l.product_id").alias("product_id"))
    lines = RS.known(lines, "product_id", products, "product_id", "_known")
    per = lines.groupBy("event_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("_known")).alias("u"))
    return ev.select("event_id").join(per, "event_id", "left").select(
        F.col("event_id").alias("id"), F.coalesce("n", F.lit(0)).cast("int").alias("lines"),
        F.coalesce("u", F.lit(0)).cast("int").alias("unknown"), (F.coalesce("u", F.lit(0)) == 0).alias("accepted"))


def anti_join_new(spark: SparkSession, base: str, cut: str = "2026-01-01 00:00:00") -> DataFrame:
    """Menu products listed on or after ``cut`` and never before it, with their first listing."""
    src = Sources(spark, base)
    rest = _docs(src, "restaurant_docs", S.RESTAURANT_DOC)
    items = rest.select("update_ts", F.explode("p.menu").alias("m")).select("update_ts", F.col("m._id").alias("product_id")) \
        .where(F.col("product_id").isNotNull())
    edge = F.lit(cut).cast("timestamp_ntz")
    before = items.where(F.col("update_ts") < edge)
    after = items.where(F.col("update_ts") >= edge)
    return RS.new_keys(after, before, ["product_id"]).groupBy("product_id").agg(F.min("update_ts").alias("first_seen"))


# ----------------------------------------------------------------------------- transforms

def parse_documents(spark: SparkSession, base: str) -> DataFrame:
    """The required fields of every order document version, typed."""
    docs = Sources(spark, base).order_docs
    p = D.parse_order_payload(normalize_extended_json("doc"))
    return docs.select("object_id", "update_ts", p["order_key"].alias("order_id"), p["ts"].alias("order_date"),
                       p["order_status"].alias("final_status"), p["restaurant_id"].alias("restaurant_id"),
                       p["user_id"].alias("user_id"), p["cost"].alias("cost"), p["items"].cast("int").alias("items"))


def json_get_default(spark: SparkSession, base: str) -> DataFrame:
    feed = Sources(spark, base).delivery_feed
    f = D.delivery_fields("body")
    return feed.select("fetch_ts", "row_offset", f["delivery_id"].alias("delivery_id"),
                       f["tip_state"].alias("tip_state"), f["tip_sum"].alias("tip_sum"))


def explode_menus(spark: SparkSession, base: str) -> DataFrame:
    docs = Sources(spark, base).restaurant_docs
    p = parse(normalize_extended_json("doc"), S.RESTAURANT_DOC)
    return docs.select(F.col("object_id").alias("restaurant_id"), "update_ts", F.posexplode(p["menu"]).alias("position", "m")).select(
        "restaurant_id", "update_ts", F.col("position").cast("int").alias("position"), F.col("m._id").alias("product_id"),
        F.col("m.name").alias("name"), F.col("m.category").alias("category"), amount(F.col("m.price")).alias("price"))


def explode_payment_lines(spark: SparkSession, base: str) -> DataFrame:
    lines = D.payment_lines(D.payment_events(Sources(spark, base).bonus_outbox))
    return lines.select(F.col("event_id").alias("id"), F.col("position").cast("int").alias("position"),
                        F.col("order_key").alias("order_id"), "user_id", "product_id", "product_name", "quantity",
                        "price", "product_cost", "bonus_payment", "bonus_grant")


def decode_events(spark: SparkSession, base: str) -> DataFrame:
    """Every outbox event typed by its kind; fields of other kinds are NULL."""
    o = Sources(spark, base).bonus_outbox
    kind = F.col("event_type")
    pay = parse("event_value", S.PAYMENT_EVENT)
    rank = parse("event_value", S.RANK_EVENT)
    bal = parse("event_value", S.BALANCE_EVENT)
    uid = parse("event_value", "user_id string")["user_id"].try_cast("long")
    is_pay, is_rank, is_bal = kind == S.PAYMENT, kind == S.RANK_CHANGE, kind == S.BALANCE
    known_kind = is_pay | is_rank | is_bal
    return o.select(
        "id", "event_ts", "event_type",
        F.when(known_kind, uid).alias("user_id"),
        F.when(is_pay, pay["order_id"]).alias("order_id"),
        F.when(is_pay, parse_seconds(pay["order_date"])).alias("order_date"),
        F.when(is_pay, F.size(pay["product_payments"])).cast("int").alias("lines"),
        F.when(is_rank, rank["rank_id"].try_cast("long")).alias("rank_id"),
        F.when(is_rank, rank["rank_name"]).alias("rank_name"),
        F.when(is_rank, amount(rank["rank_award"])).alias("rank_award"),
        F.when(is_bal, amount(bal["balance"])).alias("balance"),
    )


def parse_format_timestamps(spark: SparkSession, base: str) -> DataFrame:
    ev = D.payment_events(Sources(spark, base).bonus_outbox)
    ts = parse_seconds(F.col("order_date"))
    return ev.select(F.col("event_id").alias("id"), F.col("order_date").alias("raw"), ts.alias("ts"),
                     format_seconds(ts).alias("back"))


def lookback_window(spark: SparkSession, base: str, as_of: str = "2026-03-15 00:00:00", days: int = 7) -> DataFrame:
    """Deliveries whose latest record places them within ``days`` before ``as_of``."""
    recs = _delivery_records(Sources(spark, base).delivery_feed).select("delivery_id", "fetch_ts", "row_offset", "delivery_ts")
    latest = R.last_per_key(recs, ["delivery_id"], ["fetch_ts", "row_offset"])
    return latest.where(within_lookback("delivery_ts", as_of, days)).select("delivery_id", "delivery_ts")


def high_water_mark(spark: SparkSession, base: str, previous: int = -1,
                    types: tuple[str, ...] = ("bonus_transaction", "user_rank", "user_balance")) -> DataFrame:
    return CU.marks_by_type(Sources(spark, base).bonus_outbox, list(types), previous)


def load_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per delivery fetch run: rows read, distinct deliveries, accepted and skipped rows."""
    src = Sources(spark, base)
    dp = parse("body", S.DELIVERY_RECORD)
    recs = src.delivery_feed.select("fetch_ts", dp["delivery_id"].alias("delivery_id"), dp["order_id"].alias("order_id"),
                                    dp["courier_id"].alias("courier_id"))
    c = _classify_records(src, recs)
    return CU.load_counts(c, ["fetch_ts"], "status", ["accepted", "unknown_order", "unknown_courier"], distinct="delivery_id")


def page_slice(spark: SparkSession, base: str, page: int = 1, size: int = 50) -> DataFrame:
    """One page of the latest courier listing sorted by id (binary order), as an API serves it."""
    listing = courier_listing(Sources(spark, base).courier_feed).select("courier_id", "name")
    return K.page_of(listing, ["courier_id"], page * size, size).withColumn("position", F.col("position").cast("int"))


def courier_listing(feed: DataFrame) -> DataFrame:
    """The latest fetch run's couriers, one per id (the record with the largest row_offset)."""
    run = ST.fetch_run(feed)
    p = parse("body", S.COURIER_RECORD)
    recs = run.select("row_offset", p["_id"].alias("courier_id"), p["name"].alias("name"), "body").where(F.col("courier_id").isNotNull())
    return R.last_per_key(recs, ["courier_id"], ["row_offset"]).select("courier_id", "name", "body")


# ----------------------------------------------------------------------------- bonus-system reports

def latest_user_balances(spark: SparkSession, base: str) -> DataFrame:
    """Current balance per bonus user: the balance event with the largest id."""
    src = Sources(spark, base)
    bal = parse("event_value", S.BALANCE_EVENT)
    ev = src.bonus_outbox.where(F.col("event_type") == S.BALANCE).select(
        bal["user_id"].try_cast("long").alias("user_id"), amount(bal["balance"]).alias("balance"),
        F.col("id").alias("event_id"), "event_ts")
    latest = R.last_per_key(ev.where(F.col("user_id").isNotNull()), ["user_id"], ["event_id"])
    users = src.bonus_users.select(F.col("id").alias("user_id"), "order_user_id")
    return latest.join(users, "user_id", "left").select("user_id", "balance", "event_id", "event_ts", "order_user_id")


def user_rank_history(spark: SparkSession, base: str) -> DataFrame:
    """Every rank change with the rank it replaced (that user's preceding event by id)."""
    src = Sources(spark, base)
    rk = parse("event_value", S.RANK_EVENT)
    ev = src.bonus_outbox.where(F.col("event_type") == S.RANK_CHANGE).select(
        "id", rk["user_id"].try_cast("long").alias("user_id"), rk["rank_id"].try_cast("long").alias("rank_id"),
        rk["rank_name"].alias("rank_name"))
    ranks = src.bonus_ranks.select(F.col("id").alias("rank_id"), F.col("bonus_percent").alias("percent"))
    with_prev = R.previous_value(ev, "user_id", "id", "rank_id", "previous_rank_id")
    return with_prev.join(F.broadcast(ranks), "rank_id", "left").select(
        "id", "user_id", "rank_id", "rank_name", "previous_rank_id", "percent")


def delivery_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Records whose rating, courier or tip differs from the previous record of that delivery."""
    recs = _delivery_records(Sources(spark, base).delivery_feed)
    tip = F.concat_ws(":", F.col("tip_state"), F.col("tip_sum").cast("string"))
    recs = recs.select("delivery_id", "fetch_ts", "row_offset", "rate", "courier_id", tip.alias("tip"))
    w = Window.partitionBy("delivery_id").orderBy("fetch_ts", "row_offset")
    prev = recs.select("*", F.lag("rate").over(w).alias("p_rate"), F.lag("courier_id").over(w).alias("p_courier"),
                       F.lag("tip").over(w).alias("p_tip"), F.lag("fetch_ts").over(w).alias("p_fetch"))
    rc = ~F.col("rate").eqNullSafe(F.col("p_rate"))
    cc = ~F.col("courier_id").eqNullSafe(F.col("p_courier"))
    tc = ~F.col("tip").eqNullSafe(F.col("p_tip"))
    return prev.where(F.col("p_fetch").isNotNull() & (rc | cc | tc)).select(
        "delivery_id", "fetch_ts", "row_offset", rc.alias("rate_changed"), cc.alias("courier_changed"),
        tc.alias("tip_changed"), F.col("p_courier").alias("old_courier"), F.col("courier_id").alias("new_courier"))
