"""First and last row per key.

Both are hash aggregates (``min_by`` / ``max_by`` over a struct of the ordering columns), not
window functions: the aggregate is combined map-side before the shuffle, so a key that holds a
third of all rows costs one partial buffer per task instead of one huge sorted group.
``dropDuplicates`` would pick an arbitrary row and is never used for this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], latest: bool) -> DataFrame:
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    others = [c for c in rest if c not in order]
    # One struct led by the ordering columns: max/min of it is the wanted row, and each value is
    # carried once through the shuffle (max_by would carry the ordering columns twice).
    row = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in others])
    agg = F.max(row) if latest else F.min(row)
    picked = df.groupBy(*keys).agg(agg.alias("_row"))
    back = [F.col(f"_row._o{order.index(c)}").alias(c) if c in order else F.col(f"_row.{c}") for c in rest]
    return picked.select(*keys, *back)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the largest ``order`` tuple per key; all columns kept."""
    return _pick(df, keys, order, latest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` tuple per key; all columns kept."""
    return _pick(df, keys, order, latest=False)


def latest_documents(docs: DataFrame) -> DataFrame:
    """Latest version of every document: largest (update_ts, doc), exact repeats collapse."""
    return last_per_key(docs.select("object_id", "update_ts", "doc"), ["object_id"], ["update_ts", "doc"])


def earliest_documents(docs: DataFrame) -> DataFrame:
    """Earliest version of every document: smallest (update_ts, doc)."""
    return first_per_key(docs.select("object_id", "update_ts", "doc"), ["object_id"], ["update_ts", "doc"])


def previous_value(
    df: DataFrame, key: str, order: str, value: str, out: str, bucket_width: int = 1_000_000
) -> DataFrame:
    """Add ``out`` = ``value`` of the preceding row of the same ``key`` by the numeric ``order``.

    A plain ``lag`` over ``partitionBy(key)`` sorts each key's rows in one task, so a key holding
    a third of all rows becomes one huge group. Here each key is split into ranges of ``order``
    (``order div bucket_width``): ``lag`` runs within each (key, range), and the first row of a
    range takes the last value of the key's previous non-empty range, found from a partial
    aggregate with one row per (key, range)."""
    b = F.floor(F.col(order) / F.lit(bucket_width)).cast("long")
    tagged = df.withColumn("_range", b)
    w = Window.partitionBy(key, "_range").orderBy(order)
    inner = tagged.withColumn(out, F.lag(value).over(w)).withColumn("_first", F.lag(order).over(w).isNull())
    last = tagged.groupBy(key, "_range").agg(F.max_by(value, order).alias("_last"))
    carry = last.select(key, "_range", F.lag("_last").over(Window.partitionBy(key).orderBy("_range")).alias("_carry"))
    joined = inner.join(carry, [key, "_range"], "left")
    return joined.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(out))).drop(
        "_range", "_first", "_carry")
