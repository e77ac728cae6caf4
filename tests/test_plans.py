"""Plans that must not do the same work twice or gather a whole table in one task."""

import pytest

from tallyhouse.plans import detail as D
from tallyhouse.plans import staging as ST
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.tables import FrameSources

from .builders import delivery, frames, order_doc, payment, restaurant_doc, user_doc


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def staged(spark):
    doc = order_doc("o1", "CLOSED", "r1", "u1", "2026-01-05 10:00:00")
    return spark.createDataFrame([(doc[0], doc[2], 1)], "object_id string, object_value string, id long").repartition(1)


def test_orders_are_parsed_once_though_filters_test_their_date(spark):
    rows, unreadable, _ = D.timestamp_rows(staged(spark))
    assert [str(row.ts) for row in rows.collect()] == ["2026-01-05 10:00:00"] and unreadable.count() == 0
    assert optimized(rows).count("object_value") <= 6 and optimized(rows).count("from_json") <= 8


def test_deliveries_of_one_run_do_not_meet_in_one_task(spark):
    feed = frames(spark, delivery_feed=[delivery("2026-01-05 12:00:00", i, f"d{i}", "o1", "c1", 5) for i in range(9)])["delivery_feed"]
    orders, couriers = spark.createDataFrame([("o1",)], "order_key string"), spark.createDataFrame([("c1",)], "courier_id string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        judged = D.classify_deliveries(feed, orders, couriers)
        assert judged.where("status = 'accepted' and not run_failed").count() == 9
        assert "SortMergeJoin" not in judged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("product, kept", [("p1", 2), ("unknown", 0)])
def test_an_event_keeps_all_its_lines_or_none(spark, product, kept):
    events = frames(spark, bonus_outbox=[payment(1, "o1", "2026-01-05 10:00:00", [("p1", 1, 5, 0, 0), (product, 2, 5, 0, 0)])])["bonus_outbox"]
    orders, products = spark.createDataFrame([("o1",)], "order_key string"), spark.createDataFrame([("p1",)], "product_id string")
    judged, lines = D.classify_payments(D.payment_events(events), orders, products)
    assert lines.count() == kept and [row.status for row in judged.collect()] == ["accepted" if kept else "unknown_product"]
    assert optimized(lines).count("from_json") == 1


def test_events_and_lines_come_of_one_pass_over_the_events(spark):
    bought = [("p1", 1, 5, 0, 0), ("p2", 1, 5, 0, 0)]
    rows = [payment(1, "o1", "2026-01-05 10:00:00", bought), payment(2, "o1", "2026-01-05 10:00:00", []), payment(3, "o2", "2026-01-05 10:00:00", bought)]
    orders, products = spark.createDataFrame([("o1",)], "order_key string"), spark.createDataFrame([("p1",), ("p2",)], "product_id string")
    events, lines = D.classify_payments(D.payment_events(frames(spark, bonus_outbox=rows)["bonus_outbox"]), orders, products)
    assert sorted((row.event_id, row.status) for row in events.collect()) == [(1, "accepted"), (2, "accepted"), (3, "unknown_order")]
    assert sorted((row.event_id, row.product_id) for row in lines.collect()) == [(1, "p1"), (1, "p2")]
    assert optimized(events).count("from_json") == 1


def test_a_run_that_stores_staging_stages_each_document_once(spark, monkeypatch):
    tables = frames(
        spark, order_docs=[order_doc("o1", "CLOSED", "r1", "u1", "2026-01-05 10:00:00")], user_docs=[user_doc("u1", "Ann", "ann", "2026-01-01 00:00:00")],
        restaurant_docs=[restaurant_doc("r1", "Inn", "2026-01-01 00:00:00", [("p1", "Tea", 5)])],
    )
    staged, stage = [], ST.stage_documents
    monkeypatch.setattr(ST, "stage_documents", lambda docs, *more, **named: staged.append(docs) or stage(docs, *more, **named))
    warehouse = Warehouse(FrameSources(spark, tables), numbered=True)
    assert [row.order_key for row in warehouse.dm_orders.table.collect()] == ["o1"] == [row.order_key for row in warehouse.known_orders.collect()]
    assert len(staged) == 3


def test_a_report_of_rejected_rows_numbers_no_staged_documents(spark, monkeypatch):
    tables = frames(
        spark, order_docs=[order_doc("o1", "CLOSED", "r1", "u1", "2026-01-05 10:00:00"), order_doc("o2", "CLOSED", "r1", "nobody", "2026-01-05 11:00:00"),
                           order_doc("o3", "CLOSED", "r1", "u1", "2026-01-05 12:00:00")],
        user_docs=[user_doc("u1", "Ann", "ann", "2026-01-01 00:00:00")], restaurant_docs=[restaurant_doc("r1", "Inn", "2026-01-01 00:00:00", [("p1", "Tea", 5)])],
    )
    report = Warehouse(FrameSources(spark, tables), numbered=True).rejects().collect()
    numbered, stage = [], ST.stage_documents
    monkeypatch.setattr(ST, "stage_documents", lambda *args, **named: numbered.append(named.get("numbered", True)) or stage(*args, **named))
    assert sorted(Warehouse(FrameSources(spark, tables), stored=False).rejects().collect()) == sorted(report)
    assert {row.record for row in report} == {"o2", "o3"} and numbered == [False] * 3


def test_marts_carry_no_prices_through_their_sales(spark):
    bought = payment(1, "o1", "2026-01-05 10:00:00", [("p1", 2, 5, 0, 0)])
    tables = frames(
        spark, order_docs=[order_doc("o1", "CLOSED", "r1", "u1", "2026-01-05 10:00:00")], user_docs=[user_doc("u1", "Ann", "ann", "2026-01-01 00:00:00")],
        restaurant_docs=[restaurant_doc("r1", "Inn", "2026-01-01 00:00:00", [("p1", "Tea", 5)])], bonus_outbox=[bought],
    )
    sales = Warehouse(FrameSources(spark, tables)).sales_rows
    assert "price" not in sales.columns and [(row["count"], row.total_sum) for row in sales.collect()] == [(2, 5)]


def test_staged_documents_take_their_ids_where_they_lie(spark):
    rows = [order_doc(key, "CLOSED", "r1", "u1", f"2026-01-0{day} 10:00:00") for key, day in (("o1", 3), ("o2", 1), ("o1", 2), ("o3", 4))]
    docs = frames(spark, order_docs=[*rows, (None, *rows[0][1:])])["order_docs"]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        staged = ST.stage_documents(docs)
        assert {row.object_id: row.id for row in staged.collect()} == {"o2": 1, "o1": 2, None: 3, "o3": 4}
        plan = staged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        # One shuffle of the documents and one of their ids.
        assert plan.count("hashpartitioning(object_id") == 2 == plan.count("hashpartitioning(") - plan.count("hashpartitioning(_range")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
