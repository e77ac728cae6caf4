"""One case per business rule, on small made-up inputs."""

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.operators.merge import BatchRejected
from tallyhouse.plans import detail as D
from tallyhouse.plans import marts as M
from tallyhouse.plans import staging as ST
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.tables import FrameSources

from .builders import (OUTBOX, courier, delivery, frames, order_doc, payment, restaurant_doc, ts, user_doc,
                       write_tables)

T0 = "2024-01-01 00:00:00"


def stats(spark, rows):
    return spark.createDataFrame(
        [("c1", 2024, 3, n, Decimal(t), pairs, rs, Decimal(0)) for n, t, pairs, rs in rows],
        "courier_id string, settlement_year int, settlement_month int, orders_count long, "
        "orders_total_sum decimal(29,5), pairs long, rate_sum long, tips_sum decimal(24,2)",
    )


@pytest.mark.parametrize("total,expected", [("10000", [500, 700, 700, 800, 800, 1000]),
                                             ("100", [100, 150, 150, 175, 175, 200])])
def test_tier_boundaries(spark, total, expected):
    ratings = [399, 400, 449, 450, 489, 490]  # mean ratings 3.99 .. 4.9 in hundredths over 100 pairs
    out = M.courier_payout_tiers(stats(spark, [(1, total, 100, r) for r in ratings])).orderBy("payout").collect()
    assert [int(r.payout) for r in out] == expected


def test_mean_rating_rounds_half_up_but_tier_uses_unrounded(spark):
    s = stats(spark, [(1, "10000", 8, 33), (1, "10000", 250, 999)])  # 4.125 and 3.996
    rows = {r.rate_avg: r for r in M.courier_ledger(s.withColumn("courier_name", F.lit("x"))).collect()}
    assert set(rows) == {Decimal("4.13"), Decimal("4.00")}
    assert rows[Decimal("4.00")].courier_order_sum == Decimal("500.00")  # paid at 5%: 3.996 < 4


def staged_orders(spark, orders):
    return ST.stage_documents(frames(spark, order_docs=orders)["order_docs"], None, None, cap=None)


def dims(spark):
    t = frames(spark, user_docs=[user_doc("u1", "A", "a", T0)],
               restaurant_docs=[restaurant_doc("r1", "R", T0, [("p1", "Soup", 100)])])
    users = D.load_users(ST.stage_documents(t["user_docs"], None, None, cap=None)).table
    rests = D.load_restaurants(ST.stage_documents(t["restaurant_docs"], None, None, cap=None)).table
    return users, rests


def test_blocked_order_holds_later_ones(spark):
    users, rests = dims(spark)
    staged = staged_orders(spark, [order_doc("o1", "CLOSED", "r1", "u1", "2024-03-01 10:00:00"),
                                   order_doc("o2", "CLOSED", "r1", "u9", "2024-03-01 11:00:00"),
                                   order_doc("o3", "CLOSED", "r1", "u1", "2024-03-01 12:00:00")])
    stamps = D.load_timestamps(staged).table
    load = D.load_orders(staged, users, rests, stamps)
    assert [r.order_key for r in load.table.collect()] == ["o1"]
    assert load.cursor.first().last_id == 1
    held = {r.record: r.reason for r in load.rejects.collect()}
    assert set(held) == {"o2", "o3"} and "held behind" in held["o3"] and "held with all later ones" in held["o2"]


def test_order_missing_user_blocks(spark):
    users, rests = dims(spark)
    staged = staged_orders(spark, [order_doc("o1", "CLOSED", "r1", None, "2024-03-01 10:00:00")])
    load = D.load_orders(staged, users, rests, D.load_timestamps(staged).table)
    assert load.table.count() == 0 and load.cursor.first().last_id == -1


def sales_setup(spark, events):
    t = frames(spark,
               user_docs=[user_doc("u1", "A", "a", T0)],
               restaurant_docs=[restaurant_doc("r1", "R", T0, [("p1", "Soup", 100), ("p2", "Pie", 50)])],
               order_docs=[order_doc("o1", "CLOSED", "r1", "u1", "2024-03-01 10:00:00"),
                           order_doc("o3", "CLOSED", "r1", "u1", "2024-03-01 12:00:00")],
               bonus_outbox=events)
    wh = Warehouse(FrameSources(spark, t))
    return D.load_product_sales(wh.staged_events, wh.known_orders, wh.product_keys)


def test_skipped_event_moves_cursor_past_it(spark):
    load = sales_setup(spark, [payment(1, "o1", T0, [("p1", 1, 100, 0, 0)]), payment(2, "o2", T0, [("p1", 1, 100, 0, 0)]),
                               payment(3, "o3", T0, [("p1", 1, 100, 0, 0)])])
    assert sorted(r.order_key for r in load.table.collect()) == ["o1", "o3"]
    assert load.cursor.first().last_id == 3
    assert [(r.record, r.reason) for r in load.rejects.collect()] == [("2", "unknown_order")]


def test_trailing_skip_is_retried(spark):
    load = sales_setup(spark, [payment(1, "o1", T0, [("p1", 1, 100, 0, 0)]), payment(2, "o2", T0, [("p1", 1, 100, 0, 0)])])
    assert load.cursor.first().last_id == 1


def test_partly_known_event_gives_no_fact(spark):
    load = sales_setup(spark, [payment(1, "o1", T0, [("p1", 1, 100, 0, 0), ("p9", 1, 5, 0, 0)])])
    assert load.table.count() == 0
    assert [r.reason for r in load.rejects.collect()] == ["unknown_product"]


def test_repeated_line_overwrites(spark):
    load = sales_setup(spark, [payment(1, "o1", T0, [("p1", 2, 200, 0, 0)]), payment(2, "o1", T0, [("p1", 5, 500, 0, 0)])])
    (row,) = load.table.collect()
    assert row["count"] == 5 and row.total_sum == Decimal("500")


def test_event_without_lines_is_accepted(spark):
    load = sales_setup(spark, [payment(4, "o1", T0, [])])
    assert load.table.count() == 0 and load.cursor.first().last_id == 4


def test_product_on_two_menus_keeps_earlier_document(spark):
    t = frames(spark, restaurant_docs=[restaurant_doc("r1", "R1", "2024-01-01 00:00:00", [("p1", "First", 10)]),
                                       restaurant_doc("r2", "R2", "2024-01-02 00:00:00", [("p1", "Second", 20)])])
    wh = Warehouse(FrameSources(spark, t))
    (row,) = wh.dm_products.table.collect()
    assert (row.product_name, row.restaurant_id) == ("First", "r1")


def test_invalid_menu_items_are_quarantined(spark):
    t = frames(spark, restaurant_docs=[restaurant_doc("r1", "R1", T0, [("p1", "Ok", "450"), ("p2", "Bad", -1)])])
    load = Warehouse(FrameSources(spark, t)).dm_products
    assert [(r.product_id, r.product_price) for r in load.table.collect()] == [("p1", Decimal("450"))]
    assert [r.reason for r in load.rejects.collect()] == ["negative price"]


def test_empty_outbox_batch_is_a_noop(spark):
    outbox = frames(spark, bonus_outbox=[payment(1, "o1", T0, [])])["bonus_outbox"]
    first = ST.stage_events(outbox)
    again = ST.stage_events(outbox, first.table)
    assert again.batch.count() == 0 and again.cursor == 1 and again.table.count() == 1


def test_overlapping_outbox_batch_is_rejected(spark):
    outbox = frames(spark, bonus_outbox=[payment(1, "o1", T0, []), payment(2, "o1", T0, [])])["bonus_outbox"]
    staged = ST.stage_events(outbox).table
    with pytest.raises(BatchRejected):
        ST.stage_events(outbox, staged, cursor=0)


def test_window_edge_is_excluded(spark):
    docs = frames(spark, order_docs=[order_doc("o1", "OPEN", "r1", "u1", "2024-03-01 00:00:00"),
                                     order_doc("o2", "OPEN", "r1", "u1", "2024-03-01 00:00:01")])["order_docs"]
    out = ST.recent_documents(docs, "2024-03-09 00:00:00", days=8, k=10)
    assert [r.object_id for r in out.collect()] == ["o2"]


def test_changed_document_keeps_id_and_update_ts(spark):
    v1 = order_doc("o1", "OPEN", "r1", "u1", "2024-03-01 10:00:00")
    v2 = order_doc("o1", "CLOSED", "r1", "u1", "2024-03-01 10:00:00", at="2024-03-01 11:00:00")
    staged = ST.stage_documents(frames(spark, order_docs=[v1])["order_docs"], None, None, cap=None)
    again = ST.stage_documents(frames(spark, order_docs=[v2])["order_docs"], staged, None, cap=None)
    (row,) = again.collect()
    assert row.id == 1 and row.update_ts == ts("2024-03-01 10:00:00") and '"CLOSED"' in row.object_value


def courier_setup(spark, deliveries):
    t = frames(spark, user_docs=[user_doc("u1", "A", "a", T0)],
               restaurant_docs=[restaurant_doc("r1", "R", T0, [("p1", "Soup", 100)])],
               order_docs=[order_doc("o1", "CLOSED", "r1", "u1", "2024-03-31 22:00:00")],
               courier_feed=[courier("2024-04-01 03:00:00", 0, "c1", "One"), courier("2024-04-01 03:00:00", 1, "c2", "Two")],
               delivery_feed=deliveries, bonus_outbox=[payment(1, "o1", T0, [("p1", 1, 100, 0, 0)])])
    return Warehouse(FrameSources(spark, t))


def test_courier_change_updates_order_not_fact(spark):
    wh = courier_setup(spark, [delivery("2024-04-02 03:00:00", 0, "d1", "o1", "c1", 5, 10),
                               delivery("2024-04-07 03:00:00", 0, "d1", "o1", "c2", 4, 20)])
    (fact,) = wh.deliveries.table.collect()
    assert (fact.courier_id, fact.rate, fact.tip_sum) == ("c1", 4, Decimal("20.00"))
    assert [r.courier_id for r in wh.order_couriers.collect()] == ["c2"]


def test_tip_absent_is_zero_and_explicit_null_fails_the_run(spark):
    wh = courier_setup(spark, [delivery("2024-04-02 03:00:00", 0, "d1", "o1", "c1", 5),
                               delivery("2024-04-07 03:00:00", 0, "d1", "o1", "c1", 3, None)])
    (fact,) = wh.deliveries.table.collect()
    assert fact.tip_sum == Decimal("0.00") and fact.rate == 5  # the second run failed and changed nothing


def test_month_comes_from_the_order(spark):
    wh = courier_setup(spark, [delivery("2024-04-02 03:00:00", 0, "d1", "o1", "c1", 5, 10, at="2024-04-01 00:30:00")])
    (row,) = wh.ledger().collect()
    assert (row.settlement_year, row.settlement_month) == (2024, 3)


def test_stale_settlement_row_stays(spark):
    cols = "restaurant_id string, restaurant_name string, settlement_date date, orders_count long, " \
           "orders_total_sum decimal(14,2), orders_bonus_payment_sum decimal(14,2), " \
           "orders_bonus_granted_sum decimal(14,2), order_processing_fee decimal(14,2), restaurant_reward_sum decimal(14,2)"
    d1, d2 = ts("2024-03-01 00:00:00").date(), ts("2024-03-02 00:00:00").date()
    z = Decimal("1.00")
    prior = spark.createDataFrame([("r1", "Old", d1, 1, z, z, z, z, z), ("r1", "Old", d2, 1, z, z, z, z, z)], cols)
    current = spark.createDataFrame([("r1", "New", d2, 5, z * 5, z, z, z, z)], cols)
    out = {r.settlement_date: r for r in M.refresh_settlement(prior, current).collect()}
    assert out[d1].orders_count == 1 and out[d2].orders_count == 5 and out[d2].restaurant_name == "Old"


def test_unicode_survives_staging(spark):
    t = frames(spark, user_docs=[user_doc("u1", "  Ярослава Вершинин ", "USER1", T0)])
    (row,) = Warehouse(FrameSources(spark, t)).dm_users.table.collect()
    assert (row.user_name, row.user_login) == ("  Ярослава Вершинин ", "USER1")


def test_range_checks_report_each_violation(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = frames(spark,
               restaurant_docs=[restaurant_doc("r1", "R", T0, [("p1", "Bad", -1)])],
               order_docs=[order_doc("o1", "CLOSED", "r1", "u1", "2019-05-01 10:00:00")],
               bonus_outbox=[payment(1, "o1", T0, [("p1", 1, 100, 0, 0)])],
               delivery_feed=[delivery("2024-04-02 03:00:00", 0, "d0", "o1", "c1", 0),
                              delivery("2024-04-02 03:00:00", 1, "d6", "o1", "c1", 6)])
    out = {(r.source, r.record, r.field) for r in jobs.check_range(spark, write_tables(base, t)).collect()}
    assert out == {("delivery", "d0", "rate"), ("delivery", "d6", "rate"), ("menu_item", "p1", "price"),
                   ("order", "o1", "date")}


def test_outbox_schema_is_what_staging_copies(spark):
    assert OUTBOX.startswith("id bigint")
