"""Resolving natural keys against dimensions, with the three policies for an unmatched row.

* ``lookup``        -- left join; unmatched keys stay NULL.
* ``accept_prefix`` -- accept rows in arrival order up to the first unmatched one (the rest wait).
* ``split_matched`` -- skip and report each unmatched row, then carry on.
* ``all_or_nothing``-- drop a whole group if any of its members is unmatched.

Joins against dimensions are plain equi-joins: AQE turns them into broadcast joins when the
dimension is small at run time, and keeps them shuffled when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keys import literal_of


def lookup(df: DataFrame, dim: DataFrame, on: str, dim_key: str, take: dict[str, str]) -> DataFrame:
    """Left join ``df.on == dim.dim_key`` and take ``{dim column: output name}``."""
    d = dim.select(F.col(dim_key).alias("_lk"), *[F.col(k).alias(v) for k, v in take.items()])
    return df.join(d, df[on] == d["_lk"], "left").drop("_lk")


def known(df: DataFrame, on: str, dim: DataFrame, dim_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``on`` is non-null and present in ``dim.dim_key``."""
    d = dim.select(F.col(dim_key).alias("_k")).distinct().withColumn(flag, F.lit(True))
    return df.join(d, df[on] == d["_k"], "left").drop("_k").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def blocker(df: DataFrame, ok: Column, seq: str) -> DataFrame:
    """One-row frame with the smallest ``seq`` whose row fails ``ok`` (NULL if none)."""
    return df.where(~F.coalesce(ok, F.lit(False))).agg(F.min(seq).alias("_block"))


def accept_prefix(df: DataFrame, ok: Column, seq: str) -> tuple[DataFrame, DataFrame]:
    """Rows before the first failing one, in ``seq`` order, and all waiting rows: that one, with
    ``_blocks`` true, and every later one.

    The cut is one scalar (the blocker's ``seq``) brought to the driver and applied as a literal
    filter, so the rows are never sorted or gathered and the filter can reach the scan. Rows after
    the blocker are not validated further."""
    cut = blocker(df, ok, seq).first()["_block"]
    if cut is None:
        return df, df.where(F.lit(False)).withColumn("_blocks", F.lit(False))
    edge = literal_of(cut, df.schema[seq].dataType)
    return df.where(F.col(seq) < edge), df.where(F.col(seq) >= edge).withColumn("_blocks", F.col(seq) == edge)


def split_matched(df: DataFrame, reasons: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Accepted rows, and rejected rows with the first failing reason, tested in order."""
    reason = None
    for name, ok in reasons:
        cond = ~F.coalesce(ok, F.lit(False))
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    tagged = df.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def all_or_nothing(lines: DataFrame, group: Sequence[str], ok: Column, flag: str = "_group_ok") -> DataFrame:
    """Add ``flag``: every line of the group passes ``ok``. A grouped ``bool_and`` joined back,
    instead of a window, so a huge group is combined map-side."""
    per = lines.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    verdict = per.groupBy(*group).agg(F.bool_and("_ok").alias(flag))
    return per.drop("_ok").join(verdict, list(group), "left")


def new_keys(df: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key the target lacks (a left anti join)."""
    return df.join(target.select(*keys).distinct(), list(keys), "left_anti")
