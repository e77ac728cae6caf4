"""The whole warehouse over one set of raw sources, as lazily built DataFrames.

``Warehouse(sources)`` stages every document version (no look-back window, no cap), loads the
detail layer in dependency order (timestamps before orders) and exposes the marts. Each
attribute is built on first use, so a job that needs only the settlement never plans the
courier side. ``write_all`` stores every table under a folder, cursors last.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas as S
from tallyhouse.functions.extjson import parse
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.plans import detail as D
from tallyhouse.plans import marts as M
from tallyhouse.plans import staging as ST
from tallyhouse.sources.tables import Sources
from tallyhouse.storage import shared_folder, written_by_key


class Warehouse:
    """With ``numbered``, lookups and facts read the staging tables with dense ids as well. A run that stores
    these tables then stages and parses each document once; the marts alone need no dense ids.

    Without ``stored`` no staging table is kept, so the loaders too read documents as received, in arrival order."""

    def __init__(self, sources: Sources, as_of: str | None = None, days: int = ST.LOOKBACK_DAYS, cap: int | None = None,
                 numbered: bool = False, stored: bool = True):
        if numbered and not stored:
            raise ValueError("only stored staging tables have dense ids")
        self.src = sources
        self.numbered, self.stored = numbered, stored
        self.as_of, self.days, self.cap = as_of, days, cap
        self._run_dir: str | None = None

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate that several later steps read as a Parquet table in the session's
        shared folder and read it back. This cuts the lineage, so later steps and a lost executor
        re-read the table instead of re-parsing every document."""
        if self._run_dir is None:
            self._run_dir = f"{shared_folder(self.src.spark)}/warehouse-{uuid.uuid4().hex}"
        path = f"{self._run_dir}/{name}"
        df.write.parquet(path)
        return self.src.spark.read.parquet(path)

    # ----------------------------------------------------------------- staging
    def _stage(self, docs: DataFrame) -> DataFrame:
        """Staged envelope keyed by arrival order for the detail loaders (see ``numbered``)."""
        return ST.stage_documents(docs, None, self.as_of, self.days, self.cap, numbered=False)

    def _stage_numbered(self, docs: DataFrame) -> DataFrame:
        return ST.stage_documents(docs, None, self.as_of, self.days, self.cap)

    @cached_property
    def staged_users(self) -> DataFrame:
        return self.numbered_users if self.numbered else self._keep(self._stage(self.src.user_docs), "staged_users")

    @cached_property
    def staged_restaurants(self) -> DataFrame:
        return self.numbered_restaurants if self.numbered else self._keep(self._stage(self.src.restaurant_docs), "staged_restaurants")

    @cached_property
    def staged_orders(self) -> DataFrame:
        """Staged orders, parsed: what later steps read of them is a small part of the documents."""
        if self.numbered:
            return self.parsed_orders
        return self._keep(D.parse_staged_orders(self._stage(self.src.order_docs)), "staged_orders")

    @cached_property
    def numbered_users(self) -> DataFrame:
        """Staged users with dense ids, as stored in staging and loaded into dm_users."""
        return self._keep(self._stage_numbered(self.src.user_docs), "numbered_users") if self.stored else self.staged_users

    @cached_property
    def numbered_restaurants(self) -> DataFrame:
        if not self.stored:
            return self.staged_restaurants
        return self._keep(self._stage_numbered(self.src.restaurant_docs), "numbered_restaurants")

    @cached_property
    def numbered_orders(self) -> DataFrame:
        return self._keep(self._stage_numbered(self.src.order_docs), "numbered_orders")

    @cached_property
    def parsed_orders(self) -> DataFrame:
        """Staged orders with dense ids, parsed, for dm_timestamps and dm_orders."""
        if not self.stored:
            return self.staged_orders
        return self._keep(D.parse_staged_orders(self.numbered_orders), "parsed_orders")

    @cached_property
    def staged_events(self) -> DataFrame:
        return self.src.bonus_outbox.select("id", "event_ts", "event_type", "event_value")

    # ----------------------------------------------------------------- keys the lookups resolve against
    @cached_property
    def user_keys(self) -> DataFrame:
        return first_per_key(D.user_rows(self.staged_users)[0], ["user_id"], ["staged_id"])

    @cached_property
    def restaurant_keys(self) -> DataFrame:
        return first_per_key(D.restaurant_rows(self.staged_restaurants)[0], ["restaurant_id"], ["staged_id"])

    @cached_property
    def timestamp_keys(self) -> DataFrame:
        return D.timestamp_rows(self.staged_orders)[0]

    @cached_property
    def product_keys(self) -> DataFrame:
        return D.product_rows(self.staged_restaurants, self.restaurant_keys)[0]

    @cached_property
    def known_orders(self) -> DataFrame:
        """Facts, couriers and marts all join orders on their key, so the tables behind them lie in buckets of it."""
        orders = D.known_orders(self.staged_orders, self.user_keys, self.restaurant_keys, self.timestamp_keys)
        return written_by_key(orders, "known_orders", "order_key")

    @cached_property
    def courier_keys(self) -> DataFrame:
        """Every courier id fetched in any run."""
        return ST.staged_runs(self.src.courier_feed, "_id").select(F.col("_id").alias("courier_id")).distinct()

    # ----------------------------------------------------------------- detail layer
    @cached_property
    def dm_users(self) -> D.Load:
        return D.load_users(self.numbered_users)

    @cached_property
    def dm_restaurants(self) -> D.Load:
        return D.load_restaurants(self.numbered_restaurants)

    @cached_property
    def dm_products(self) -> D.Load:
        return D.load_products(self.numbered_restaurants, self.restaurant_keys)

    @cached_property
    def dm_timestamps(self) -> D.Load:
        return D.load_timestamps(self.parsed_orders)

    @cached_property
    def dm_orders(self) -> D.Load:
        return D.load_orders(self.parsed_orders, self.user_keys, self.restaurant_keys, self.timestamp_keys)

    @cached_property
    def dm_couriers(self) -> D.Load:
        return D.load_couriers(self.src.courier_feed)

    def _judged_lines(self) -> DataFrame:
        return D.judged_lines(D.payment_events(self.staged_events), self.known_orders, self.product_keys)

    @cached_property
    def judged_lines(self) -> DataFrame:
        return self._keep(self._judged_lines(), "judged_lines")

    @cached_property
    def sales(self) -> D.Load:
        return D.load_judged_sales(self.judged_lines)

    @cached_property
    def sales_rows(self) -> DataFrame:
        """The sales fact without surrogate ids and prices, which no mart reads."""
        _, lines = D.events_and_lines(self.judged_lines if self.numbered else self._judged_lines())
        last = lines.repartition("order_key").groupBy("order_key", "product_id").agg(
            F.max_by(F.struct(F.col("quantity").alias("count"), F.col("product_cost").alias("total_sum"),
                              "bonus_payment", "bonus_grant"), F.struct("event_id", "position")).alias("v")
        ).select("order_key", "product_id", "v.*")
        return written_by_key(last, "sales_rows", "order_key")

    @cached_property
    def classified_deliveries(self) -> DataFrame:
        return D.classify_deliveries(self.src.delivery_feed, self.known_orders, self.courier_keys)

    @cached_property
    def deliveries(self) -> D.Load:
        return D.load_deliveries(self.classified_deliveries)

    @cached_property
    def delivery_rows(self) -> DataFrame:
        """The delivery fact, for the marts."""
        return written_by_key(self.deliveries.table.repartition("order_key"), "delivery_rows", "order_key")

    @cached_property
    def order_couriers(self) -> DataFrame:
        return written_by_key(D.couriers_of_orders(self.known_orders, self.classified_deliveries), "order_couriers", "order_key")

    @cached_property
    def courier_names(self) -> DataFrame:
        """dm_couriers without surrogate ids."""
        return self.dm_couriers_rows

    @cached_property
    def dm_couriers_rows(self) -> DataFrame:
        p = parse("body", S.COURIER_RECORD)
        runs = ST.staged_runs(self.src.courier_feed, "_id")
        return runs.groupBy(F.col("_id").alias("courier_id")).agg(
            F.max_by(p["name"], F.struct("fetch_ts", "staged_pos")).alias("courier_name"))

    # ----------------------------------------------------------------- marts
    def daily_sales(self) -> DataFrame:
        return M.daily_restaurant_sales(self.sales_rows, self.known_orders, self.restaurant_keys)

    def settlement(self) -> DataFrame:
        return M.settlement_report(self.sales_rows, self.known_orders, self.restaurant_keys)

    def sales_star(self) -> DataFrame:
        return M.sales_star(self.sales_rows, self.known_orders, self.restaurant_keys)

    def delivery_star(self) -> DataFrame:
        return M.delivery_star(self.sales_rows, self.known_orders, self.order_couriers, self.courier_names,
                               self.delivery_rows)

    def courier_stats(self) -> DataFrame:
        return M.courier_month_stats(self.sales_rows, self.known_orders, self.order_couriers, self.courier_names,
                                     self.delivery_rows)

    def ledger(self) -> DataFrame:
        return M.courier_ledger(self.courier_stats())

    # ----------------------------------------------------------------- storing
    def rejects(self) -> DataFrame:
        loads = [self.dm_users, self.dm_restaurants, self.dm_products, self.dm_timestamps, self.dm_orders,
                 self.sales, self.deliveries]
        out = loads[0].rejects
        for ld in loads[1:]:
            out = out.unionByName(ld.rejects)
        return out

    def staging_tables(self) -> dict[str, DataFrame]:
        return {
            "stg/ordersystem_users": self.numbered_users,
            "stg/ordersystem_restaurants": self.numbered_restaurants,
            "stg/ordersystem_orders": self.numbered_orders,
            "stg/bonussystem_ranks": ST.stage_ranks(self.src.bonus_ranks),
            "stg/bonussystem_users": ST.stage_bonus_users(self.src.bonus_users),
            "stg/bonussystem_events": self.staged_events,
        }

    def detail_tables(self) -> dict[str, DataFrame]:
        """The five dimensions and the sales fact, timestamps before orders."""
        return {
            "dds/dm_users": self.dm_users.table,
            "dds/dm_restaurants": self.dm_restaurants.table,
            "dds/dm_products": self.dm_products.table,
            "dds/dm_timestamps": self.dm_timestamps.table,
            "dds/dm_orders": self.dm_orders.table,
            "dds/fct_product_sales": self.sales.table,
        }

    def courier_tables(self) -> dict[str, DataFrame]:
        """Courier staging, dimension and delivery fact, and the orders with their couriers."""
        return {
            "stg/api_couriers": ST.stage_api_run(self.src.courier_feed, "_id"),
            "stg/api_deliveries": ST.stage_api_run(self.src.delivery_feed, "delivery_id"),
            "dds/dm_couriers": self.dm_couriers.table,
            "dds/fct_deliveries": self.deliveries.table,
            "dds/dm_orders": D.set_order_couriers(self.dm_orders.table, self.order_couriers),
        }

    def mart_tables(self) -> dict[str, DataFrame]:
        return {"cdm/dm_settlement_report": self.settlement(), "cdm/dm_courier_ledger": self.ledger()}

    def cursors(self) -> DataFrame:
        loads = {"dm_users": self.dm_users, "dm_restaurants": self.dm_restaurants, "dm_products": self.dm_products,
                 "dm_timestamps": self.dm_timestamps, "dm_orders": self.dm_orders, "fct_product_sales": self.sales}
        out = None
        for key, ld in loads.items():
            row = ld.cursor.select(F.lit(key).alias("workflow_key"), "last_id")
            out = row if out is None else out.unionByName(row)
        return out

    def write(self, out_dir: str, tables: dict[str, DataFrame], with_cursors: bool = True) -> DataFrame:
        """Write ``tables`` under ``out_dir`` (each to its own new path), the rejected rows, and the
        cursors last, so a crash before the cursors leaves the previous cursors in charge. Returns
        one row per table with the row count read back from what was written."""
        spark = self.src.spark
        root = out_dir.rstrip("/")
        tables = dict(tables)
        if with_cursors:
            tables["dds/rejected_rows"] = self.rejects()
        for name, df in tables.items():
            df.write.parquet(f"{root}/{name}")
        names = list(tables)
        if with_cursors:
            self.cursors().write.parquet(f"{root}/dds/srv_wf_settings")
            names.append("dds/srv_wf_settings")
        counts = [(n, spark.read.parquet(f"{root}/{n}").count()) for n in names]
        return spark.createDataFrame(counts, "table string, rows bigint")

    def write_all(self, out_dir: str) -> DataFrame:
        """Every source through staging and the detail layer into both marts, in dependency order."""
        tables = {**self.staging_tables(), **self.detail_tables(), **self.courier_tables(), **self.mart_tables()}
        return self.write(out_dir, tables)
