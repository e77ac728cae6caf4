"""Relational sources read over JDBC: whole snapshots and rows above a load cursor.

Reads are split into ``num_partitions`` ranges of a numeric column so executors fetch in
parallel, and the cursor predicate (``id > cursor``) is pushed into the database query rather
than filtered after the transfer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str],
    partition_column: str = "id",
    lower: int = 0,
    upper: int = 1,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Chosen columns of a whole table, read in ``num_partitions`` parallel ranges."""
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                         numPartitions=num_partitions, properties=properties or {})
    return df.select(*columns)


def read_above(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str],
    cursor: int,
    id_column: str = "id",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Rows with ``id_column > cursor``; Spark pushes the comparison into the JDBC query."""
    df = spark.read.jdbc(url, table, properties=properties or {})
    return df.where(F.col(id_column) > F.lit(cursor)).select(*columns)
