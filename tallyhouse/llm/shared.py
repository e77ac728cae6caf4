"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.storage import shared_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared folder and read it back, so that later steps neither repeat
    its work nor depend on the executors that did it."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(rows: DataFrame, key: Column, bound: int) -> DataFrame:
    """About ``bound`` rows, and never more, chosen by a hash of their key; all rows if there are no more.

    For fitting models only. The same rows are chosen each time unless the bound cuts some off."""
    total = max(rows.count(), 1)
    share = min(1.0, 0.9 * bound / total) if total > bound else 1.0
    return rows.where(F.pmod(F.xxhash64(key, F.lit(17)), F.lit(1 << 30)) < int(share * (1 << 30))).limit(bound)
