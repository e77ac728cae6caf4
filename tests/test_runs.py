"""Loaders over stored tables: what each run writes, and a second and third run on top of the first."""

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans import marts as M
from tallyhouse.sources.tables import Sources

from .conftest import rows_of


@pytest.mark.parametrize("job,name,cursor", [
    (jobs.dim_users, "dm_users", True), (jobs.dim_restaurants, "dm_restaurants", True), (jobs.dim_products, "dm_products", True),
    (jobs.dim_timestamps, "dm_timestamps", True), (jobs.dim_orders, "dm_orders", True),
    (jobs.fact_product_sales, "fct_product_sales", True), (jobs.fact_deliveries, "fct_deliveries", False),
])
def test_a_loader_stores_its_table_rejects_and_cursor(spark, data_dir, tmp_path, job, name, cursor):
    returned = job(spark, f"{data_dir}/sf0.001", out_dir=str(tmp_path))
    assert returned.count() == spark.read.parquet(f"{tmp_path}/dds/{name}").count() > 0
    assert set(spark.read.parquet(f"{tmp_path}/dds/rejected_rows").columns) == {"table", "record", "reason"}
    if cursor:
        mark = spark.read.parquet(f"{tmp_path}/dds/srv_wf_settings").first()
        assert mark.workflow_key == name and mark.last_id is not None


def test_a_second_run_continues_and_a_third_changes_nothing(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    rows = jobs.detail_second_run(spark, base, out_dir=str(tmp_path)).collect()
    assert len({(row.table_name, row.record_key) for row in rows}) == len(rows) and {row.run for row in rows} == {1, 2}
    # The second run's loaders look for staged ids above the first run's, and no file mixes both.
    seen = spark.read.parquet(f"{tmp_path}/run1/stg/ordersystem_orders").agg(F.max("id")).first()[0]
    files = spark.read.parquet(f"{tmp_path}/run2/stg/ordersystem_orders").groupBy(F.input_file_name()).agg(F.min("id").alias("low"), F.max("id").alias("high"))
    assert {(row.low > seen, row.high > seen) for row in files.collect()} == {(False, False), (True, True)}
    whole = {row.user_id for row in jobs.dim_users(spark, base).collect()}
    assert {row.record_key for row in rows if row.table_name == "dm_users"} == whole

    class Nothing(Sources):
        def __getattr__(self, name):
            return getattr(Sources(spark, base), name).where(F.lit(False))

    third = jobs.load_dimensions(Nothing(spark, base), f"{tmp_path}/run2", f"{tmp_path}/run3")
    for name, table in third.items():
        before = spark.read.parquet(f"{tmp_path}/run2/dds/{name}")
        assert sorted(map(str, table.collect())) == sorted(map(str, before.collect()))
    for run in ("run1", "run2"):
        assert spark.read.parquet(f"{tmp_path}/{run}/dds/srv_wf_settings").count() == 5


def test_warehouse_runs_update_what_changed_and_a_third_changes_nothing(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    rows = jobs.warehouse_second_run(spark, base, out_dir=str(tmp_path)).collect()
    assert len({(row.table_name, row.record_key) for row in rows}) == len(rows) and len({row.table_name for row in rows}) == 4

    def stored(run, name):
        return spark.read.parquet(f"{tmp_path}/{run}/{name}")

    # The settlement of touched days equals one computed from all orders and upserted.
    whole = M.settlement_report(stored("run2", "dds/fct_product_sales"), stored("run2", "dds/dm_orders"), stored("run2", "dds/dm_restaurants"))
    want = M.refresh_settlement(stored("run1", "cdm/dm_settlement_report"), whole)
    assert rows_of(stored("run2", "cdm/dm_settlement_report").collect()) == rows_of(want.collect())

    class Nothing(Sources):
        def __getattr__(self, name):
            return getattr(Sources(spark, base), name).where(F.lit(False))

    third = jobs.load_warehouse(Nothing(spark, base), f"{tmp_path}/run2", f"{tmp_path}/run3")
    for name in ("fct_product_sales", "fct_deliveries"):
        assert rows_of(third[name].collect()) == rows_of(stored("run2", f"dds/{name}").collect())
    for name in ("dm_settlement_report", "dm_courier_ledger"):
        assert rows_of(third[name].collect()) == rows_of(stored("run2", f"cdm/{name}").collect())


@pytest.mark.parametrize("star", [jobs.sales_star, jobs.delivery_star])
def test_stars_join_orders_without_shuffling_them(spark, data_dir, star):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = star(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin [order_key" in plan and "Exchange hashpartitioning(order_key" not in plan
