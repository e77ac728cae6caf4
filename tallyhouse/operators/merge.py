"""Keyed merges as pure ``(target, batch) -> DataFrame`` functions.

Parquet tables take no ``MERGE`` or ``UPDATE``, so each merge computes the new table, and the
caller writes it to a new path. All merges are one full-outer (or anti) join on the key; Spark
shuffles both sides on the key once, and AQE broadcasts a small side.

``seq`` names an arrival-order column of the batch; the last (or first) batch row by ``seq``
wins per key, taken with a partial hash aggregate rather than a sorted window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.operators.ranking import first_per_key, last_per_key


class BatchRejected(RuntimeError):
    """A batch broke a table constraint; nothing was written."""


def upsert(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    seq: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Insert new keys; overwrite every non-key column of known keys with the batch's last row.

    Columns in ``keep`` (such as a surrogate ``id`` or a first-arrival time) keep the target's
    value for known keys. Presence flags decide which side wins, so a NULL in the batch
    overwrites a value (``coalesce`` would not)."""
    keys = list(keys)
    if seq:
        batch = last_per_key(batch, keys, seq)
    if target is None:
        return batch
    cols = target.columns
    b = batch.select(*[c for c in cols if c in batch.columns]).withColumn("_in_batch", F.lit(True))
    t = target.withColumn("_in_target", F.lit(True))
    joined = t.alias("t").join(b.alias("b"), keys, "full")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c not in batch.columns:
            out.append(F.col(f"t.{c}").alias(c))
        elif c in keep:
            out.append(F.when(F.col("t._in_target"), F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
        else:
            out.append(F.when(F.col("b._in_batch"), F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    return joined.select(*out)


def partial_update(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    seq: Sequence[str],
    updatable: Sequence[str],
) -> DataFrame:
    """Upsert where only ``updatable`` columns change; the others keep their first-inserted value.

    Within the batch, updatable columns come from the last row by ``seq`` and the others from the
    first, both as partial aggregates."""
    keys = list(keys)
    updatable = list(updatable)
    others = [c for c in batch.columns if c not in keys and c not in updatable and c not in seq]
    rank = F.struct(*[F.col(c) for c in seq])
    aggs = []
    if updatable:
        aggs.append(F.max_by(F.struct(*updatable), rank).alias("_last"))
    if others:
        aggs.append(F.min_by(F.struct(*others), rank).alias("_first"))
    folded = batch.groupBy(*keys).agg(*aggs)
    sel = list(keys) + (["_last.*"] if updatable else []) + (["_first.*"] if others else [])
    folded = folded.select(*sel)
    if target is None:
        return folded
    return upsert(target, folded, keys, keep=[c for c in target.columns if c not in updatable])


def insert_missing(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    seq: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of the batch whose key the target lacks; the first by ``seq`` wins per key.
    Returns only the new rows, so the caller can number them before the union."""
    keys = list(keys)
    if seq:
        batch = first_per_key(batch, keys, seq)
    if target is None:
        return batch
    return batch.join(target.select(*keys), keys, "left_anti")


def overlapping_keys(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch keys already in the target, plus keys repeated within the batch."""
    keys = list(keys)
    in_target = batch.select(*keys).join(target.select(*keys), keys, "left_semi").distinct()
    repeated = batch.groupBy(*keys).count().where("count > 1").select(*keys)
    return in_target.unionByName(repeated).distinct()


def append_unique(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append a batch; a key already present (or repeated in the batch) rejects the whole batch.

    The check is a semi join evaluated before anything is written; only its emptiness (a scalar)
    reaches the driver."""
    keys = list(keys)
    if target is None:
        dup = batch.groupBy(*keys).count().where("count > 1")
        if not dup.isEmpty():
            raise BatchRejected(f"batch repeats keys {keys}")
        return batch
    clash = overlapping_keys(target, batch, keys)
    if not clash.isEmpty():
        raise BatchRejected(f"batch holds keys {keys} already in the table")
    return target.unionByName(batch.select(*target.columns))


def update_from(target: DataFrame, changes: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Set ``columns`` on target rows whose key is in ``changes``; never insert."""
    keys = list(keys)
    ch = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_hit", F.lit(True))
    joined = target.join(ch, keys, "left")
    out = []
    for c in target.columns:
        if c in columns:
            out.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def add_column(df: DataFrame, name: str, dtype: str | T.DataType) -> DataFrame:
    """Add a nullable column if absent; idempotent."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(None).cast(dtype))
