"""Properties of keys, merges and staging that hold whatever the data and the partitioning."""

import tempfile

from pyspark.sql import functions as F

from tallyhouse.functions.extjson import normalize_extended_json
from tallyhouse.operators.keys import assign_dense_ids, page_of
from tallyhouse.operators.merge import partial_update, update_from, upsert
from tallyhouse.plans import staging as ST
from tallyhouse.sources.paged import read_paged

from .builders import order_doc, frames


def test_dense_ids_ignore_partitioning_and_buckets(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"), F.lit("x").alias("v"))
    one = {r.k: r.id for r in assign_dense_ids(df.repartition(1), ["k"]).collect()}
    many = {r.k: r.id for r in assign_dense_ids(df.repartition(200), ["k"], rows_per_task=30).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(1, 5001))
    assert all(one[k] == k + 1 for k in one)


def test_pages_are_slices_of_the_sorted_listing(spark):
    listing = spark.range(0, 3000).select(F.lpad(((F.col("id") * 7919) % 3000).cast("string"), 4, "0").alias("k"), F.col("id").alias("v"))
    want = sorted((row.k, row.v) for row in listing.collect())
    for offset, size in ((0, 50), (1480, 50), (990, 120), (2980, 50), (3000, 50), (0, 5000)):
        page = sorted(map(tuple, page_of(listing, ["k"], offset, size, rows_per_task=100).collect()))
        assert page == [(offset + i, *row) for i, row in enumerate(want[offset:offset + size])]
    assert page_of(listing.limit(0), ["k"], 0, 50).collect() == []


def test_upsert_overwrites_nulls_and_keeps_listed_columns(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, v string, id int")
    batch = spark.createDataFrame([(2, None, 99), (3, "c", 30)], "k int, v string, id int")
    out = {r.k: (r.v, r.id) for r in upsert(target, batch, ["k"], keep=["id"]).collect()}
    assert out == {1: ("a", 10), 2: (None, 20), 3: ("c", 30)}


def test_update_from_never_inserts(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    changes = spark.createDataFrame([(1, "z"), (2, "y")], "k int, v string")
    assert [tuple(r) for r in update_from(target, changes, ["k"], ["v"]).collect()] == [(1, "z")]


def test_partial_update_in_two_slices_equals_one(spark):
    rows = [(1, 1, "o1", 5), (1, 2, "o9", 3), (2, 1, "o2", 4), (1, 3, "o7", 1)]
    df = spark.createDataFrame(rows, "k int, seq int, first_val string, last_val int")
    whole = partial_update(None, df, ["k"], ["seq"], ["last_val"])
    first = partial_update(None, df.where("seq <= 1"), ["k"], ["seq"], ["last_val"])
    both = partial_update(first, df.where("seq > 1"), ["k"], ["seq"], ["last_val"])
    assert sorted(map(tuple, whole.select("k", "first_val", "last_val").collect())) == \
        sorted(map(tuple, both.select("k", "first_val", "last_val").collect()))


def test_staging_replay_changes_nothing_and_split_equals_whole(spark):
    docs = frames(spark, order_docs=[order_doc(f"o{i}", "OPEN", "r1", "u1", f"2024-03-0{1 + i % 5} 10:00:00")
                                     for i in range(12)])["order_docs"]
    whole = ST.stage_documents(docs, None, None, cap=None)
    replay = ST.stage_documents(docs, whole, None, cap=None)
    early = ST.stage_documents(docs.where("update_ts < '2024-03-03'"), None, None, cap=None)
    split = ST.stage_documents(docs.where("update_ts >= '2024-03-03'"), early, None, cap=None)
    key = lambda df: sorted(map(tuple, df.select("object_id", "id", "update_ts", "object_value").collect()))
    assert key(whole) == key(replay) == key(split)


def fake_api(records, fail_at=None):
    """A paged API over an in-memory list, made up for the test."""

    def fetch(offset, limit, params):
        if fail_at is not None and offset >= fail_at:
            raise RuntimeError("error response")
        return records[offset:offset + limit]

    return fetch


def test_paged_read_returns_every_record_once(spark):
    for n in (0, 49, 50, 101):
        records = [f'{{"_id": "c{i:03d}"}}' for i in range(n)]
        out = sorted((r.seq, r.body) for r in read_paged(spark, fake_api(records), partitions=3).collect())
        assert out == list(enumerate(records))


def test_paged_read_fails_on_error(spark):
    records = [f'{{"_id": "c{i}"}}' for i in range(120)]
    try:
        read_paged(spark, fake_api(records, fail_at=50)).collect()
    except Exception as e:
        assert "error response" in str(e)
    else:
        raise AssertionError("an error response did not fail the read")


def test_daily_replay_equals_a_loop_of_runs(spark):
    """The set-based replay against the literal loop: one capped, windowed run per midnight."""
    import datetime as dt

    versions = []
    for i in range(40):
        when = dt.datetime(2024, 3, 1, 6) + dt.timedelta(hours=7 * i)
        versions.append(order_doc(f"o{i % 13}", "OPEN" if i % 3 else "CLOSED", "r1", "u1",
                                  when.isoformat(sep=" "), at=when.isoformat(sep=" ")))
    docs = frames(spark, order_docs=versions + versions[:5])["order_docs"]
    runs = [dt.datetime(2024, 3, 2) + dt.timedelta(days=d) for d in range(12)]
    staged, first_run = None, {}
    for run in runs:
        staged = ST.stage_documents(docs, staged, run.isoformat(sep=" "), days=3, cap=4)
        staged = spark.createDataFrame(staged.collect(), staged.schema)
        for r in staged.collect():
            first_run.setdefault(r.object_id, run)
    expected = sorted((r.object_id, r.object_value, r.update_ts, first_run[r.object_id]) for r in staged.collect())
    got = ST.replay_daily_staging(docs, runs[0].isoformat(sep=" "), runs[-1].isoformat(sep=" "), days=3, cap=4)
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_previous_value_equals_lag_across_ranges(spark):
    from pyspark.sql import Window

    from tallyhouse.operators.ranking import previous_value

    rows = [(i % 3 if i % 5 else 0, i * 7, None if i % 11 == 0 else i) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, seq long, v int")
    want = df.withColumn("p", F.lag("v").over(Window.partitionBy("k").orderBy("seq")))
    got = previous_value(df, "k", "seq", "v", "p", bucket_width=50)
    assert sorted(map(tuple, got.select("k", "seq", "v", "p").collect())) == sorted(map(tuple, want.collect()))


def test_a_very_long_wrapped_id_is_unwrapped(spark):
    long = "a" * 200_000  # made up: far longer than any id
    row = spark.createDataFrame([(f'{{"_id": {{"$oid": "{long}"}}}}',)], "doc string").select(normalize_extended_json("doc")).first()
    assert row[0] == f'{{"_id": "{long}"}}'
