"""Embedding whitening by blockwise QR and a bidiagonal quotient-difference solver.

Components are compared on a fixed grid: each becomes a whole number, so counts, sums and deviations are
exact and repeated vectors are recognised. Every distinct vector counts once. Blocks of centred rows are
reduced to triangles by QR, and triangles to one, so the covariance is never formed and no task holds more
than a block. The last triangle has one row for each dimension; its singular values and vectors give the
directions in which whitened vectors have variance one and no covariance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bidiagonal import principal_directions
from tallyhouse.llm.shared import stored

#: Rows that a task reduces at once, and the triangles that one task joins.
BLOCK = 4096
JOINED = 64
RESULT = "n long, deviation long, component int, whitened double, explained double, identity_error double"


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=dtype).reshape(len(column), -1)


def _rows(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.reshape(-1))


def _centred(column: pa.Array, n: int, sums: np.ndarray) -> np.ndarray:
    """x - sums / n with the numerator in whole numbers."""
    return (_matrix(column, np.int64) * n - sums) / n


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays([_rows(_matrix(batch.column("x"), np.int64).sum(axis=0)[None, :])], ["part"])


def _triangle_batches(n: int, sums: np.ndarray):
    """The triangle of all rows of a task; ``n`` is 0 for rows that are centred already."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((0, len(sums)))
        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK):
                rows = batch.column("x").slice(begin, BLOCK)
                block = _centred(rows, n, sums) if n else _matrix(rows, np.float64)
                triangle = np.linalg.qr(np.vstack([triangle, block]), mode="r")
        if len(triangle):
            yield pa.RecordBatch.from_arrays([_rows(triangle)], ["x"])
    return run


def _product_batches(n: int, sums: np.ndarray, directions: np.ndarray):
    """Sums of the whitened components and of their products, for each batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                white = _centred(batch.column("x"), n, sums) @ directions
                yield pa.RecordBatch.from_arrays([_rows(np.append(white.sum(axis=0), white.T @ white)[None, :])], ["part"])
    return run


def _whitened_batches(n: int, sums: np.ndarray, directions: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                white = _rows(_centred(batch.column("x"), n, sums) @ directions)
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("deviation"), white], ["id", "deviation", "whitened"])
    return run


def _added(parts: DataFrame) -> np.ndarray:
    """The sum of equally long arrays; one number for each place reaches the driver."""
    totals = parts.select(F.posexplode("part").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("sum"))
    return np.array([row["sum"] for row in totals.orderBy("place").collect()])


def _triangle(fit: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangle R with R'R = centred rows' products."""
    rows = stored(fit.mapInArrow(_triangle_batches(n, sums), "x array<double>"), "triangles")
    while (left := rows.count()) > JOINED * len(sums):
        rows = rows.repartition(-(-left // (JOINED * len(sums))))
        rows = stored(rows.mapInArrow(_triangle_batches(0, sums), "x array<double>"), "triangles")
    square = np.zeros((len(sums), len(sums)))
    last = np.linalg.qr(_matrix(rows.toArrow().column("x").combine_chunks(), np.float64), mode="r")
    square[:len(last)] = last
    return square


def on_grid(vector: Column, steps: int, offset: int) -> Column:
    """Each component times ``steps``, rounded down, plus ``offset``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long") + offset)


def whiten(
    vectors: DataFrame, id_col: str, vector_col: str, components: int = 16, steps: int = 64, offset: int = 1_000_000,
) -> DataFrame:
    """One row for each vector and principal component, up to ``components``, in order of falling variance.

    Vectors are taken on a grid of ``steps`` to a unit. Returns the id column, ``n`` (distinct vectors),
    ``deviation`` (the sum over dimensions of (n * x - sum)^2, exact), ``component`` from 1, ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far the whitened
    vectors' covariance is from the identity at most).

    Null vectors, those with null or non-finite components and those of another than the commonest length
    are left out. Repeated rows are returned each, but count once. Directions without variance give no
    component, so equal vectors alone, or none, give no rows. Numbers beyond a long's range are an error."""
    values = F.col(vector_col)
    valid = vectors.where(
        (F.size(values) > 0) & F.forall(values, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    ).select(F.col(id_col).alias("id"), on_grid(values, steps, offset).alias("x"))
    kind = vectors.schema[id_col].dataType.simpleString()
    lengths = valid.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    valid = valid.where(F.size("x") == (lengths["size"] if lengths else 0))
    fit = stored(valid.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    sums = _added(fit.mapInArrow(_sum_batches, "part array<long>"))
    squares, directions = principal_directions(_triangle(fit, n, sums), len(sums)) if n > 1 else (np.zeros(0), None)
    if not len(squares):
        empty = vectors.sparkSession.createDataFrame([], f"id {kind}, {RESULT}")
        return empty.withColumnRenamed("id", id_col)
    explained = squares[:components] / squares.sum()
    scaled = directions[:, :components] / np.sqrt(squares[:components] / n)
    products = _added(fit.mapInArrow(_product_batches(n, sums, scaled), "part array<double>")) / n
    k = len(explained)
    error = float(np.abs(products[k:].reshape(k, k) - np.outer(products[:k], products[:k]) - np.eye(k)).max())

    total = F.lit([int(s) for s in sums])
    gaps = F.zip_with("x", total, lambda x, s: x * n - s)
    deviation = F.aggregate(gaps, F.lit(0).cast("long"), lambda sum_, gap: sum_ + gap * gap)
    white = valid.withColumn("deviation", deviation).mapInArrow(
        _whitened_batches(n, sums, scaled), f"id {kind}, deviation long, whitened array<double>"
    )
    return white.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias(id_col), F.lit(n).cast("long").alias("n"), "deviation", (F.col("place") + 1).alias("component"), "whitened",
        F.get(F.lit(explained.tolist()), F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )
