"""Gapless numbering of rows inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.shared import stored

#: Parts in which a group is counted; no task sorts more than a group's share of one part.
PARTS = 1024


def with_places(rows: DataFrame, group_col: str, place_col: str) -> DataFrame:
    """Adds each row's place in its group, without gaps from 0.

    Rows are spread over parts by a hash of all their columns. A place is the number of rows in the
    group's earlier parts plus the order inside the part, so no group is ever sorted as a whole.
    The rows are stored once. Equal rows have places of their own."""
    kept = stored(rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS)).cast("int")), "grouped")
    counts = kept.groupBy(group_col, "_part").count()
    before = Window.partitionBy(group_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(group_col).alias("_group"), F.col("_part").alias("_of"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")
    )
    inside = Window.partitionBy(group_col, "_part").orderBy(*rows.columns)
    return (
        kept.withColumn("_place", F.row_number().over(inside))
        .join(offsets, F.col(group_col).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
        .select(*rows.columns, (F.col("_before") + F.col("_place") - 1).alias(place_col))
    )
