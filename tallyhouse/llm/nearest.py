"""Approximate nearest neighbours with a permutation index.

A few vectors of a sample serve as pivots. Every vector is represented by its pivots from near to far.
It is posted in the inverted files of its nearest pivots, and a query opens the files of its own
nearest ones. Inside a file, vectors are ranked by the footrule distance between the two orders of
pivots, and the better half is compared by exact cosine, with all that are as near as its last. Files
are cut into blocks of bounded size.

Equal vectors are posted and searched once, with as many of their smallest ids as a result can name, so
a common vector neither fills the files nor crowds out others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.shared import bounded_sample, stored

#: Vectors sampled for pivots, and the pivots taken: one for each 64 vectors within these bounds.
SAMPLE = 4096
PIVOTS = (16, 128)
#: Nearest pivots under which a vector is posted, and which a query looks up.
POSTED = 12
OPENED = 16
#: Share of a file's block that is compared exactly, and the least number.
COMPARED = 0.5
LEAST_COMPARED = 512
BLOCK = 2048
QUERY_BLOCK = 512


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def choose_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` unit vectors from a sample, none almost equal to an earlier one."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    chosen: list[np.ndarray] = []
    for vector in unit:
        if len(chosen) < count and (not chosen or (np.array(chosen) @ vector).max() < 0.9):
            chosen.append(vector)
    return np.array(chosen)


def _order_batches(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = np.argsort(-(_matrix(batch.column("vector")) @ pivots.T), axis=1, kind="stable").astype(np.int16)
                ends = np.arange(0, order.size + 1, len(pivots), dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), batch.column("ids"), batch.column("vector"), pa.ListArray.from_arrays(ends, order.reshape(-1))],
                    ["key", "ids", "vector", "pivots"],
                )
    return run


def _ranks(order: np.ndarray) -> np.ndarray:
    """Each pivot's rank for each vector; the farther half of the pivots share one rank."""
    ranks = np.empty_like(order)
    np.put_along_axis(ranks, order, np.arange(order.shape[1], dtype=order.dtype)[None, :], axis=1)
    return np.minimum(ranks, max(order.shape[1] // 2, POSTED))


def _compare(k: int):
    """The nearest posted vectors of each query of a block, by exact cosine and then by smallest id."""
    def run(posted: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(posted) and len(queries):
            pivot = posted.column("pivot")[0].as_py()
            smallest, asked = np.array([ids[0] for ids in posted.column("ids").to_pylist()]), np.asarray(queries.column("key"))
            vectors, wanted = _matrix(posted.column("vector")), _matrix(queries.column("vector"))
            norms = np.sqrt((vectors * vectors).sum(axis=1))
            ranks, query_order = _ranks(_matrix(posted.column("pivots")).astype(np.int16)), _matrix(queries.column("pivots")).astype(np.int16)
            for query, vector, order, rank in zip(asked, wanted, query_order, _ranks(query_order)):
                before = order[:int(np.flatnonzero(order == pivot)[0])]
                rest = np.flatnonzero(~(ranks[:, before] < POSTED).any(axis=1))
                distance = np.abs(ranks[rest] - rank).sum(axis=1, dtype=np.int32)
                many = max(int(COMPARED * len(rest)), LEAST_COMPARED)
                if many < len(rest):
                    rest = rest[distance <= np.partition(distance, many - 1)[many - 1]]
                cosine = (vectors[rest] * vector).sum(axis=1) / (norms[rest] * np.sqrt((vector * vector).sum()))
                best = np.lexsort((smallest[rest], -cosine))[:k]
                found.append((np.full(len(best), query), rest[best], cosine[best]))
        keys, places, scores = [np.concatenate(part) for part in zip(*found)] if found else [np.zeros(0)] * 3
        ids = posted.column("ids").combine_chunks().take(pa.array(places, pa.int64())) if found else pa.array([], pa.list_(pa.int64()))
        return pa.table([pa.array(keys, pa.int64()), ids, pa.array(scores, pa.float64())], names=["key", "ids", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, query: str, k: int, id_col: str, vector_col: str) -> DataFrame:
    """The ``k`` nearest vectors found for each row that fulfils the condition ``query``.

    Returns ``query_id``, ``rank`` from 1, the id column and ``score``, the cosine in double precision,
    by falling score and then by id. Every vector but the query's own id is a candidate. Null and zero
    vectors, those with null or non-finite components and those of another than the commonest length
    take no part. Repeated rows count once. With few rows all are compared exactly."""
    values = F.col(vector_col)
    whole = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(values, lambda x: x != 0)
    valid = vectors.where(F.col(id_col).isNotNull() & whole).select(
        F.col(id_col).cast("long").alias("id"), values.cast("array<double>").alias("vector"), F.expr(query).alias("asked")
    )
    sizes = valid.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return valid.select(
            F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(id_col), F.lit(0.0).alias("score")
        )
    valid = valid.where(F.size("vector") == sizes["size"]).withColumn("key", F.xxhash64("vector"))
    sample = bounded_sample(valid, F.col("id"), SAMPLE).select("vector").toArrow()
    pivots = choose_pivots(_matrix(sample.column("vector")), min(max(sizes["count"] // 64, PIVOTS[0]), PIVOTS[1]))

    order = F.dense_rank().over(Window.partitionBy("key").orderBy("id"))
    distinct = (
        valid.select("key", "id", "vector").withColumn("order", order).where(F.col("order") <= k + 1)
        .groupBy("key").agg(F.array_sort(F.collect_set("id")).alias("ids"), F.first("vector").alias("vector"))
    )
    index = stored(
        distinct.select("key", "ids", "vector")
        .mapInArrow(_order_batches(pivots), "key long, ids array<long>, vector array<double>, pivots array<short>"),
        "permutations",
    )
    asked = stored(valid.where("asked").select(F.col("id").alias("query_id"), "key").dropDuplicates(["query_id"]), "asked")
    queries = stored(index.drop("ids").join(asked, "key", "left_semi"), "queries")
    posts = index.select("*", F.explode(F.slice("pivots", 1, POSTED)).alias("pivot"))
    openings = queries.select("*", F.explode(F.slice("pivots", 1, OPENED)).alias("pivot"))
    posted, opened = ({row["pivot"]: row["count"] for row in rows.select("pivot").groupBy("pivot").count().collect()} for rows in (posts, openings))

    def parts(sizes: dict[int, int], block: int) -> Column:
        counts = F.lit([-(-sizes.get(pivot, 1) // block) for pivot in range(len(pivots))])
        return F.get(counts, F.col("pivot").cast("int")).cast("long")

    def dealt(rows: DataFrame, own: str, own_parts: Column, other: str, other_parts: Column) -> DataFrame:
        """One block of its own side for each row, with every block of the other side."""
        return rows.withColumn(own, F.pmod(F.xxhash64("key"), own_parts)).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), other_parts - 1))
        )

    of_posts, of_queries = parts(posted, BLOCK), parts(opened, QUERY_BLOCK)
    keys = ["pivot", "post_block", "query_block"]
    found = (
        dealt(posts, "post_block", of_posts, "query_block", of_queries).groupBy(*keys)
        .cogroup(dealt(openings, "query_block", of_queries, "post_block", of_posts).groupBy(*keys))
        .applyInArrow(_compare(k + 1), "key long, ids array<long>, score double")
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (
        found.join(asked, "key").select("query_id", F.explode("ids").alias("id"), "score").where("id <> query_id")
        .distinct().withColumn("rank", place).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
