"""Dense surrogate keys without a single-task global ``row_number()``.

A global ``row_number()`` runs on one task, and ``monotonically_increasing_id`` depends on the
physical partitioning. Instead:

1. Only the ordering columns are written out; the rest of a row never takes part in the numbering.
2. Spark deals them into ranges, as many as there are ``ROWS_PER_TASK`` rows, and each task sorts its
   range and notes every row's place in it. However large the table, a task numbers about as many rows.
3. Places plus the number of rows in all earlier ranges are the ids, which the rows take by a join.

The ids are dense, ordered, and the same whatever the partitioning.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.storage import written

#: Rows that one task numbers, about.
ROWS_PER_TASK = 1_000_000


def _literal(value, dtype: T.DataType) -> Column:
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.StructType):
        return F.struct(*[_literal(value[i], f.dataType).alias(f.name) for i, f in enumerate(dtype.fields)])
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    if isinstance(dtype, T.TimestampType):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp")
    if isinstance(dtype, (T.DecimalType,)) and isinstance(value, decimal.Decimal):
        return F.lit(value).cast(dtype)
    if isinstance(value, (dt.date, str, int, float, bool)):
        return F.lit(value).cast(dtype)
    return F.lit(value).cast(dtype)


def literal_of(value, dtype: T.DataType) -> Column:
    """A literal column of ``dtype`` holding ``value`` as collected from a DataFrame."""
    return _literal(value, dtype)


def assign_dense_ids(
    df: DataFrame, order: Sequence[str], id_col: str = "id", start: int = 1, rows_per_task: int = ROWS_PER_TASK,
    key: str | None = None,
) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... in ``order``, nulls first. No two rows may be equal in ``order``.

    ``key`` may name a column of ``order`` that has no value twice. Rows then take their ids by it alone, and
    rows that a grouping by ``key`` has just dealt out stay where they are."""
    order = list(order)
    keys = written(df.select(*order), "keys")
    ranges = max(1, -(-keys.count() // rows_per_task))
    dealt = keys.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    # The upper bits of Spark's number are the range, the lower 33 the place in it.
    placed = written(dealt.withColumn("_at", F.monotonically_increasing_id()), "placed-keys").withColumn("_range", F.shiftright("_at", 33))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range").agg(F.count("*").alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    ids = placed.join(offsets, "_range").select(
        *[F.col(name).alias(f"_key{i}") for i, name in enumerate(order)], (place + F.col("_before") + start).cast("long").alias("_id")
    )
    if key is not None:
        ids = ids.select(F.col(f"_key{order.index(key)}").alias(key), "_id")
        found = F.col("_id")
        if not keys.where(F.col(key).isNull()).isEmpty():  # a join finds no match for a null
            found = F.coalesce(found, F.lit(ids.where(F.col(key).isNull()).first()["_id"]))
        return df.join(ids, key, "left").select(*df.columns, found.alias(id_col))
    same = reduce(Column.__and__, [df[name].eqNullSafe(ids[f"_key{i}"]) for i, name in enumerate(order)])
    return df.join(ids, same).select(*df.columns, F.col("_id").alias(id_col))


def next_ids(new_rows: DataFrame, existing: DataFrame | None, order: Sequence[str], id_col: str = "id") -> DataFrame:
    """Ids for rows not yet in a table: continue after the table's largest id."""
    if existing is None:
        return assign_dense_ids(new_rows, order, id_col, 1)
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_top")).first()["_top"]
    return assign_dense_ids(new_rows, order, id_col, int(top) + 1)


def page_of(df: DataFrame, order: Sequence[str], offset: int, size: int, position: str = "position",
            rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The rows at places ``offset`` to ``offset + size - 1`` in ``order``, with their place from 0.

    Rows are dealt into ranges but not sorted. Counts per range tell which ranges the page lies in, and only
    those are read again and sorted, each in its own task, so a page far down costs what the first one does.
    No two rows may be equal in ``order``."""
    rows = written(df, "listing")
    ranges = max(1, -(-rows.count() // rows_per_task))
    dealt = written(rows.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()), "dealt-listing")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("_range").agg(F.count("*").alias("_rows")).withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    crossed = counts.where((F.col("_before") < offset + size) & (F.col("_before") + F.col("_rows") > offset))
    first, last = crossed.agg(F.min("_range"), F.max("_range")).first()
    # Each file holds one range, so Parquet statistics skip the files of all others.
    near = dealt.where(F.col("_range").between(F.lit(first), F.lit(last)))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) + F.col("_before") - 1
    at = near.join(crossed.select("_range", "_before"), "_range").withColumn(position, place)
    return at.where(F.col(position).between(offset, offset + size - 1)).select(position, *df.columns)
