"""Load cursors: the high-water mark a loader has reached, and per-load counts.

A cursor table holds ``(workflow_key, last_id)``. Reading a missing key gives the default -1;
saving is an upsert on ``workflow_key``. The cursor is written after the rows it covers, so a
crash in between leaves rows ahead of the cursor, which every loader here tolerates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.merge import upsert

CURSOR_SCHEMA = "workflow_key string, last_id bigint"
NO_CURSOR = -1


def read_cursor(cursors: DataFrame | None, key: str, default: int = NO_CURSOR) -> int:
    if cursors is None:
        return default
    row = cursors.where(F.col("workflow_key") == key).select("last_id").first()
    return default if row is None or row["last_id"] is None else int(row["last_id"])


def cursor_row(spark: SparkSession, key: str, last_id: int) -> DataFrame:
    return spark.createDataFrame([(key, int(last_id))], CURSOR_SCHEMA)


def save_cursor(cursors: DataFrame | None, spark: SparkSession, key: str, last_id: int) -> DataFrame:
    return upsert(cursors, cursor_row(spark, key, last_id), ["workflow_key"])


def high_water_mark(df: DataFrame, previous: int = NO_CURSOR, id_col: str = "id") -> DataFrame:
    """One-row frame ``mark``: the largest id above ``previous``, or ``previous`` if none."""
    return df.where(F.col(id_col) > F.lit(previous)).agg(
        F.coalesce(F.max(id_col), F.lit(previous)).cast("long").alias("mark")
    )


def marks_by_type(
    events: DataFrame, types: Sequence[str], previous: int = NO_CURSOR, all_label: str = "*"
) -> DataFrame:
    """High-water mark per listed event type plus one over all events, in one aggregate pass."""
    above = events.where(F.col("id") > F.lit(previous))
    aggs = [F.max(F.when(F.col("event_type") == F.lit(t), F.col("id"))).alias(f"m{i}") for i, t in enumerate(types)]
    aggs.append(F.max("id").alias("mall"))
    wide = above.agg(*aggs)
    pairs = [F.struct(F.lit(t).alias("event_type"), F.col(f"m{i}").alias("mark")) for i, t in enumerate(types)]
    pairs.append(F.struct(F.lit(all_label).alias("event_type"), F.col("mall").alias("mark")))
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select(
        "p.event_type", F.coalesce(F.col("p.mark"), F.lit(previous)).cast("long").alias("mark")
    )


def load_counts(df: DataFrame, group: Sequence[str], status: str, statuses: Sequence[str], distinct: str | None = None) -> DataFrame:
    """Rows read and rows per status, per group, in one aggregate (``count_if`` per status)."""
    aggs = [F.count(F.lit(1)).alias("rows_read")]
    if distinct:
        aggs.append(F.countDistinct(distinct).alias("deliveries"))
    aggs += [F.count_if(F.col(status) == F.lit(s)).alias(s) for s in statuses]
    return df.groupBy(*group).agg(*aggs)
