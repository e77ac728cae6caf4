"""History reports on small made-up documents, with results worked out by hand."""

import datetime as dt
import json
from decimal import Decimal

from tallyhouse import reports

from .builders import date, frames, oid, order_doc, restaurant_doc, ts, write_tables


def test_price_changes_skip_versions_without_a_price(spark, tmp_path):
    docs = [
        restaurant_doc("r1", "R", "2026-01-01 00:00:00", [("p1", "Soup", 100), ("p2", "Tea", "50")]),
        restaurant_doc("r1", "R", "2026-01-02 00:00:00", [("p1", "Soup", -1), ("p2", "Tea", 50.0)]),
        restaurant_doc("r1", "R", "2026-01-03 00:00:00", [("p1", "Hot soup", 120), ("p1", "Soup", 130)]),
        restaurant_doc("r2", "Q", "2026-01-04 00:00:00", [("p1", "Soup", 90)]),
    ]
    rows = reports.menu_price_history(spark, write_tables(str(tmp_path), frames(spark, restaurant_docs=docs + docs[:1]))).collect()
    assert [tuple(row) for row in rows] == [
        ("r1", "p1", "Hot soup", ts("2026-01-01 00:00:00"), ts("2026-01-03 00:00:00"), Decimal(100), Decimal(120))
    ]


def paid(key, user, when, cost, status="CLOSED"):
    body = {"_id": oid(key), "date": date(when), "final_status": status, "restaurant": {"id": oid("r")}, "user": {"id": oid(user)}, "cost": cost}
    return key, ts(when), json.dumps(body)


def test_customers_count_in_the_month_of_their_first_order(spark, tmp_path):
    docs = [
        paid("o1", "u1", "2025-11-05 10:00:00", 10), paid("o2", "u1", "2025-11-30 23:00:00", "5.5"), paid("o3", "u1", "2026-01-31 10:00:00", None),
        paid("o4", "u2", "2025-11-20 10:00:00", 1), paid("o5", "u3", "2026-01-01 00:00:00", 7), paid("o6", "u2", "2026-01-01 10:00:00", 9, "CANCELLED"),
    ]
    rows = reports.customer_retention(spark, write_tables(str(tmp_path), frames(spark, order_docs=docs))).collect()
    november, january = dt.date(2025, 11, 1), dt.date(2026, 1, 1)
    assert sorted(tuple(row) for row in rows) == [
        (november, 0, 2, 2, 3, Decimal("16.5")), (november, 2, 2, 1, 1, Decimal(0)), (january, 0, 1, 1, 1, Decimal(7))
    ]


def test_durations_run_from_open_to_the_first_final_version(spark, tmp_path):
    when = "2026-01-05 10:00:00"
    docs = [
        order_doc("o1", "OPEN", "r", "u", when), order_doc("o1", "CLOSED", "r", "u", when, "2026-01-05 10:30:00"),
        order_doc("o1", "CANCELLED", "r", "u", when, "2026-01-05 11:30:00"), order_doc("o2", "OPEN", "r", "u", when),
        order_doc("o2", "CANCELLED", "r", "u", when, "2026-01-05 10:45:00"), order_doc("o3", "OPEN", "r", "u", when),
        order_doc("o4", "OPEN", "r", "u", when), order_doc("o4", "CLOSED", "r", "u", when, "2026-01-05 09:00:00"),
    ]
    rows = reports.order_status_durations(spark, write_tables(str(tmp_path), frames(spark, order_docs=docs))).collect()
    assert [tuple(row) for row in rows] == [("r", dt.date(2026, 1, 5), 2, 1, 37.5, 37.5, 45.0)]


def test_changes_are_told_by_value(spark, tmp_path):
    versions = [
        '{"_id": {"$oid": "u"}, "a": {"x": 1, "y": [1, 2.50]}, "n": 450, "t": "caf\\u00e9 5.0", "update_ts": 1}',
        '{"t": "café 5.0", "n": 450.0, "a": {"y": [1.0, 2.5], "x": 1}, "_id": "u", "update_ts": 2}',
        '{"t": "café 5.0", "n": "450", "a": {"y": [2.5, 1], "x": 1}, "_id": "u", "z": null}',
        '{"t": "Café 5.0", "n": "450", "a": {"y": [2.5, 1], "x": 1}, "_id": "u"}',
        "cut off {",
        '{"n": 45e1}',
        '{"n": 450}',
    ]
    docs = [("u", ts(f"2026-01-{day:02d} 00:00:00"), doc) for day, doc in enumerate(versions, 1)]
    rows = reports.document_changes(spark, write_tables(str(tmp_path), frames(spark, user_docs=docs + docs[:2], order_docs=docs[:1]))).orderBy("version").collect()
    assert {(row.collection, row.object_id) for row in rows} == {("users", "u")}
    assert [(row.version, row.changed_fields, row.old_values, row.new_values) for row in rows] == [
        (2, [], "{}", "{}"),
        (3, ["a", "n", "z"], '{"a":{"x":1,"y":[1,2.5]},"n":450}', '{"a":{"x":1,"y":[2.5,1]},"n":"450","z":null}'),
        (4, ["t", "z"], '{"t":"café 5.0","z":null}', '{"t":"Café 5.0"}'),
        (5, ["_id", "a", "n", "t"], '{"_id":"u","a":{"x":1,"y":[2.5,1]},"n":"450","t":"Café 5.0"}', "{}"),
        (6, ["n"], "{}", '{"n":450}'),
        (7, [], "{}", "{}"),
    ]
