"""Reading the raw source tables from a folder of Parquet exports.

Each source is one Parquet dataset ``<base>/<name>.parquet``. Reads are lazy; Catalyst prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw feeds of the delivery business.
SOURCES = (
    "user_docs", "restaurant_docs", "order_docs",
    "bonus_ranks", "bonus_users", "bonus_outbox",
    "courier_feed", "delivery_feed",
)


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


class Sources:
    """Lazy handles on the raw tables below one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read(self.spark, self.base, name)


class FrameSources(Sources):
    """Raw tables given as DataFrames (for example built by another job), by name."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        super().__init__(spark, "")
        self.frames = frames

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self.__dict__.get("frames", {}):
            raise AttributeError(name)
        return self.frames[name]
