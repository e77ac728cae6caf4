"""Staging layer: raw feeds copied into keyed envelopes.

* documents  -> ``ordersystem_{users,restaurants,orders}``: one row per document id, the latest
  payload normalized to plain JSON, the first arrival time and a surrogate id kept forever.
* API feeds  -> ``api_{couriers,deliveries}``: one fetch run, one row per record key.
* bonus system -> ``bonussystem_{ranks,users,events}``: snapshot upsert, insert-once, and an
  append-only event copy above a cursor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.extjson import normalize_extended_json, once, parse
from tallyhouse.functions.timefmt import ntz_literal, within_lookback
from tallyhouse.operators.cursor import NO_CURSOR
from tallyhouse.operators.keys import assign_dense_ids, next_ids
from tallyhouse.operators.merge import append_unique, insert_missing, update_from, upsert

DOC_ORDER = ["update_ts", "object_id", "doc"]

# Default document read: look back 8 days from the run instant. A cap on the number of documents
# is a choice of the job that sets it; by default there is none.
LOOKBACK_DAYS = 8


# ----------------------------------------------------------------------------- documents

def document_candidates(docs: DataFrame, as_of: str | None = None, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Document versions changed within ``(as_of - days, as_of]``; all versions if ``as_of`` is None."""
    d = docs.select("object_id", "update_ts", "doc")
    if as_of is not None:
        d = d.where(within_lookback("update_ts", as_of, days))
    return d


def recent_documents(docs: DataFrame, as_of: str, days: int = LOOKBACK_DAYS, k: int = 10_000) -> DataFrame:
    """The ``k`` oldest distinct versions in the look-back window, with ``position`` 1..k.

    ``orderBy(...).limit(k)`` plans as a top-k (``TakeOrderedAndProject``): each task keeps k
    rows, so the cap bounds the final single-task numbering."""
    top = document_candidates(docs, as_of, days).distinct().orderBy(*DOC_ORDER).limit(k)
    w = Window.orderBy(*DOC_ORDER)
    return top.select(F.row_number().over(w).cast("int").alias("position"), "object_id", "update_ts", "doc")


def _fold_versions(applied: DataFrame, normalize: bool = True) -> DataFrame:
    """Per document id: update_ts of its first applied version and the latest payload,
    normalized to plain JSON unless ``normalize`` is False."""
    value = normalize_extended_json("_last.doc") if normalize else F.col("_last.doc")
    return applied.groupBy("object_id").agg(
        F.min("update_ts").alias("update_ts"),
        F.max(F.struct("update_ts", "doc")).alias("_last"),
    ).select("object_id", value.alias("object_value"), "update_ts")


def stage_documents(
    docs: DataFrame,
    staged: DataFrame | None = None,
    as_of: str | None = None,
    days: int = LOOKBACK_DAYS,
    cap: int | None = None,
    numbered: bool = True,
) -> DataFrame:
    """Apply one staging run to the envelope table and return the new table.

    Candidates are the versions in the look-back window (exact repeats once), the ``cap`` oldest
    by (update_ts, object_id, doc). A new document id gets the next id in order of first
    application; a known one replaces only ``object_value`` and keeps ``update_ts`` and ``id``.
    ``as_of=None`` and ``cap=None`` stage every version.

    ``numbered=False`` (only over an empty table) gives each row its arrival key
    ``struct(update_ts, object_id)`` as ``id`` instead of a dense number: the same order, with no
    numbering pass, for loaders that only need staging order. Its ``object_value`` is the latest
    payload as received: the detail loaders unwrap the few fields they read themselves."""
    cand = document_candidates(docs, as_of, days)
    if cap is not None:
        cand = cand.distinct().orderBy(*DOC_ORDER).limit(cap)
    folded = _fold_versions(cand, normalize=numbered or staged is not None)
    if staged is None and not numbered:
        return folded.select("object_id", "object_value", "update_ts", F.struct("update_ts", "object_id").alias("id"))
    if staged is None:
        return assign_dense_ids(folded, ["update_ts", "object_id"], key="object_id").select("object_id", "object_value", "update_ts", "id")
    refreshed = update_from(staged, folded, ["object_id"], ["object_value"])
    new = insert_missing(staged, folded, ["object_id"])
    new = next_ids(new, staged, ["update_ts", "object_id"])
    return refreshed.unionByName(new.select(*refreshed.columns))


def replay_daily_staging(
    docs: DataFrame,
    first_run: str,
    last_run: str,
    days: int = LOOKBACK_DAYS,
    cap: int = 2**31 - 1,
) -> DataFrame:
    """What staging holds after one capped, windowed run every midnight from ``first_run`` to
    ``last_run``, computed as one set-based plan instead of a loop of jobs.

    A version falls in the windows of at most ``days`` runs (the midnights in
    ``[update_ts, update_ts + days)``), so each row fans out to a bounded number of runs. Each
    run keeps its ``cap`` oldest candidates. To find them without sorting a run's whole window in
    one task, candidates are counted per (run, hour); that table has at most
    runs x (days x 24 + 1) rows, fixed by the parameters, so it is broadcast. Hours wholly inside
    the cap are kept as they are, and only the one hour per run that crosses the cap is ranked.
    Per document: the payload of the last version applied (by run, then order within the run),
    and the update_ts and run of its first application."""
    cand = docs.select("object_id", "update_ts", "doc").distinct()
    start = F.to_date("update_ts").cast("timestamp_ntz")
    first = F.when(F.col("update_ts") == start, start).otherwise(start + F.expr("INTERVAL 1 DAY"))
    runs = F.sequence(first, first + F.make_dt_interval(F.lit(days - 1)), F.expr("INTERVAL 1 DAY"))
    lo, hi = ntz_literal(first_run), ntz_literal(last_run)
    fanned = (cand.withColumn("run", F.explode(runs)).where((F.col("run") >= lo) & (F.col("run") <= hi))
              .withColumn("hour", F.unix_date(F.to_date("update_ts")) * 24 + F.hour("update_ts")))
    per_hour = fanned.groupBy("run", "hour").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("run").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    per_hour = per_hour.select("run", "hour", "n", F.coalesce(before, F.lit(0)).alias("before")) \
        .where(F.col("before") < F.lit(cap))
    tagged = fanned.join(F.broadcast(per_hour), ["run", "hour"])
    whole = tagged.where(F.col("before") + F.col("n") <= F.lit(cap))
    crossing = tagged.where(F.col("before") + F.col("n") > F.lit(cap))
    w = Window.partitionBy("run", "hour").orderBy(*DOC_ORDER)
    ranked = crossing.withColumn("_pos", F.row_number().over(w)).where(F.col("before") + F.col("_pos") <= F.lit(cap))
    applied = whole.unionByName(ranked.drop("_pos"))
    order = F.struct("run", "update_ts", "object_id", "doc")
    return applied.groupBy("object_id").agg(
        F.max_by("doc", order).alias("doc"),
        F.min_by(F.struct("update_ts", "run"), order).alias("_first"),
    ).select(
        "object_id",
        normalize_extended_json("doc").alias("object_value"),
        F.col("_first.update_ts").alias("update_ts"),
        F.col("_first.run").alias("first_run"),
    )


# ----------------------------------------------------------------------------- API records

def fetch_run(feed: DataFrame, run: str | None = None) -> DataFrame:
    """Rows of one fetch run: ``run`` (a zone-less timestamp text), or the latest run."""
    if run is not None:
        return feed.where(F.col("fetch_ts") == ntz_literal(run))
    latest = feed.agg(F.max("fetch_ts").alias("fetch_ts"))
    return feed.join(F.broadcast(latest), "fetch_ts")


def record_key(body: str, key: str):
    return parse(body, f"`{key}` string")[key]


def stage_api_run(feed: DataFrame, key: str, run: str | None = None) -> DataFrame:
    """Replace-style staging of one fetch run: one row per record key, the body of its largest
    ``row_offset`` (repeats from shifted pages collapse), ``load_ts`` = the run, and ids 1, 2, ...
    by the key's smallest ``row_offset``. Bodies without the key are dropped."""
    rows = fetch_run(feed, run).withColumn("_key", once(record_key("body", key))).where(F.col("_key").isNotNull())
    per = rows.groupBy("_key").agg(
        F.max_by("body", "row_offset").alias("object_value"),
        F.min("row_offset").alias("_first"),
        F.max("fetch_ts").alias("load_ts"),
    )
    return assign_dense_ids(per, ["_first", "_key"]).select(
        "id", F.col("_key").alias("object_id"), "object_value", "load_ts"
    )


def staged_runs(feed: DataFrame, key: str) -> DataFrame:
    """Every fetch run staged as by ``stage_api_run``: one row per (run, key) with the run's body
    for it and its order in the run (smallest ``row_offset``), without renumbering."""
    rows = feed.withColumn("_key", once(record_key("body", key))).where(F.col("_key").isNotNull())
    return rows.groupBy("fetch_ts", "_key").agg(
        F.max_by("body", "row_offset").alias("body"),
        F.min("row_offset").alias("staged_pos"),
    ).withColumnRenamed("_key", key)


# ----------------------------------------------------------------------------- bonus system

def stage_ranks(source: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Upsert the rank snapshot on ``id``; staged ranks absent from the source stay."""
    cols = ["id", "name", "bonus_percent", "min_payment_threshold"]
    return upsert(staged, source.select(*cols), ["id"])


def stage_bonus_users(source: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Insert user ids not yet staged; staged rows never change."""
    src = source.select("id", "order_user_id")
    if staged is None:
        return src
    return staged.unionByName(insert_missing(staged, src, ["id"]))


@dataclass
class EventCopy:
    table: DataFrame
    batch: DataFrame
    cursor: int


def stage_events(outbox: DataFrame, staged: DataFrame | None = None, cursor: int | None = None) -> EventCopy:
    """Copy outbox rows with ``id > cursor`` into staging once.

    The cursor defaults to the largest id already staged (-1 if none), not to a stored value,
    so a run that stopped between writing rows and writing its cursor resumes without repeats.
    An id already staged rejects the batch before anything is written; an empty batch is a no-op."""
    cols = ["id", "event_ts", "event_type", "event_value"]
    if cursor is None:
        cursor = NO_CURSOR
        if staged is not None:
            top = staged.agg(F.max("id").alias("m")).first()["m"]
            cursor = NO_CURSOR if top is None else int(top)
    batch = outbox.select(*cols).where(F.col("id") > F.lit(cursor))
    if batch.isEmpty():
        return EventCopy(staged if staged is not None else batch, batch, cursor)
    table = append_unique(staged, batch, ["id"])
    new_cursor = int(table.agg(F.max("id")).first()[0])
    return EventCopy(table, batch, new_cursor)
