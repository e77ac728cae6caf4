"""A delivery fetch that breaks a constraint leaves table and cursor in force."""

from tallyhouse import jobs

from .builders import courier, delivery, frames, order_doc, restaurant_doc, ts, user_doc, write_tables

T0, RUNS = "2024-01-01 00:00:00", ["2024-03-11 00:00:00", "2024-03-12 00:00:00", "2024-03-13 00:00:00", "2024-03-14 00:00:00"]


def source(spark, folder):
    return write_tables(str(folder), frames(
        spark, user_docs=[user_doc("u1", "A", "a", T0)], restaurant_docs=[restaurant_doc("r1", "R", T0, [("p1", "Soup", 100)])],
        order_docs=[order_doc(f"o{i}", "CLOSED", "r1", "u1", "2024-03-10 10:00:00") for i in range(4)],
        courier_feed=[courier(RUNS[0], 0, "c1", "C")],
        delivery_feed=[
            delivery(RUNS[0], 0, "d0", "o0", "c1", 6),
            delivery(RUNS[1], 0, "d1", "o1", "c1", 4), delivery(RUNS[1], 1, "d9", "unknown", "c1", 9),
            delivery(RUNS[2], 0, "d1", "o1", "c1", 2), delivery(RUNS[2], 1, "d2", "o2", "c1", 3, tip=None, at="soon"),
            delivery(RUNS[3], 0, "d1", "o1", "c1", 5), delivery(RUNS[3], 1, "d3", "o3", "c1", 1),
        ],
    ))


def test_a_broken_fetch_changes_nothing(spark, tmp_path):
    base = source(spark, tmp_path / "raw")
    log = jobs.gated_delivery_load(spark, base, out_dir=str(tmp_path / "out")).orderBy("fetch_ts").collect()
    assert [tuple(row)[1:] for row in log] == [
        (1, 0, 1, 0, 0, False, 0, 0, 0, None),
        (2, 1, 0, 0, 0, True, 1, 0, 1, ts(RUNS[1])),
        (2, 0, 0, 1, 1, False, 0, 0, 1, ts(RUNS[1])),
        (2, 0, 0, 0, 0, True, 1, 1, 2, ts(RUNS[3])),
    ]
    marks = spark.read.parquet(f"{tmp_path}/out/srv_wf_settings").orderBy("last_ts").collect()
    assert [mark.last_ts for mark in marks] == [ts(RUNS[1]), ts(RUNS[3])]
    want = jobs.fact_deliveries(spark, base)
    assert sorted(map(str, spark.read.parquet(marks[-1].path).select(*want.columns).collect())) == sorted(map(str, want.collect()))


def test_an_unreadable_delivery_time_fails_the_run(spark, tmp_path):
    base = source(spark, tmp_path / "raw")
    rates = {row.delivery_id: row.rate for row in jobs.fact_deliveries(spark, base).collect()}
    assert rates == {"d1": 5, "d3": 1}


def test_products_wait_for_a_restaurant_staged_under_another_id(spark, tmp_path):
    twin = restaurant_doc("r1", "Twin", "2024-01-02 00:00:00", [("p2", "Tea", 50)])
    docs = [restaurant_doc("r1", "R", T0, [("p1", "Soup", 100)]), ("r2", *twin[1:])]
    base = write_tables(str(tmp_path / "raw"), frames(spark, restaurant_docs=docs))
    assert [row.product_id for row in jobs.dim_products(spark, base).collect()] == ["p1"]
