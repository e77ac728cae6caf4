"""Paged HTTP APIs as a Spark Python data source.

The API answers ``fetch(offset, limit, params) -> list[str]`` with one page of JSON records (a
page shorter than ``limit`` is the last one). Partition ``i`` of ``P`` requests pages
``i, i+P, i+2P, ...`` on an executor until it receives a short or empty page, so pages are
fetched in parallel and no record passes through the Spark driver. Every record gets
``seq = offset + position``, its place in the API's sort order.

The caller passes the fetch function (an HTTP client in production, a file-backed stand-in in
tests); it is shipped to the executors with the data source class. Bounds such as a time window
are fixed once per read and passed as ``params``, so every page sees the same window. A fetch
that raises fails the read: no partial output is produced.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

Fetch = Callable[[int, int, dict], list[str]]

PAGE_SIZE = 50
_names = itertools.count()


def read_paged(
    spark: SparkSession,
    fetch: Fetch,
    params: dict[str, str] | None = None,
    page_size: int = PAGE_SIZE,
    partitions: int = 4,
) -> DataFrame:
    """All records of a paged API as ``(seq bigint, body string)``.

    The reader classes are defined here, not at module level, so they travel to the Python
    workers by value together with ``fetch``; executors need nothing but PySpark installed."""
    name = f"paged_api_{next(_names)}"

    class PageStride(InputPartition):
        def __init__(self, index: int, stride: int):
            super().__init__(index)
            self.index, self.stride = index, stride

    class PagedReader(DataSourceReader):
        def __init__(self, options: dict):
            self.options = dict(options)

        def partitions(self):
            return [PageStride(i, partitions) for i in range(partitions)]

        def read(self, partition):
            page = partition.index
            while True:
                offset = page * page_size
                records = fetch(offset, page_size, self.options)
                for pos, rec in enumerate(records):
                    yield (offset + pos, rec)
                if len(records) < page_size:
                    return
                page += partition.stride

    class PagedApi(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return "seq bigint, body string"

        def reader(self, schema):
            return PagedReader(self.options)

    spark.dataSource.register(PagedApi)
    return spark.read.format(name).options(**(params or {})).load()


def read_paged_window(
    spark: SparkSession,
    fetch: Fetch,
    start: str,
    end: str,
    page_size: int = PAGE_SIZE,
    partitions: int = 4,
) -> DataFrame:
    """A paged API over ``[start, end)``: the bounds are fixed once and sent with every page."""
    return read_paged(spark, fetch, {"from": start, "to": end}, page_size, partitions)
