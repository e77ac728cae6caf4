"""Links that hubs leave open inside groups of similar sets, without comparing all pairs.

A group's reference holds the elements that most of its sets have. Each set a is described by its
differences from the reference, missing and added elements alike: D(a) of them. Sets a and b with n(a) and
n(b) elements are linked at p percent exactly if their common differences C fulfil

    2 * (100 + p) * C >= weight(a) + weight(b),    weight(a) = (100 + p) * D(a) - (100 - p) * n(a)

so a link needs no common differences (then both are linked with the set of least weight), or many. A
difference that only one component has can't be common to a link across components. That alone settles most
sets: of copies with random edits, nearly all. The others post what they would have in common with a partner,
that is their differences without any few that they can spare, and only sets that post the same are compared.
Sets with too many such choices post their rarest differences one by one instead, as many as a link can't avoid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.shared import stored
from tallyhouse.llm.wordhash import mix

#: Choices that a set posts at most before it posts single differences.
CHOICES = 64


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All elements of binary sets end to end, and each set's length."""
    sets = [np.frombuffer(value.as_buffer(), np.int64) if value.is_valid else np.zeros(0, np.int64) for value in column]
    return np.concatenate(sets) if sets else np.zeros(0, np.int64), np.array([len(one) for one in sets], dtype=np.int64)


def _usage_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many sets of a batch have each element, by group."""
    for batch in batches:
        values, lengths = _flat(batch.column("shingles"))
        groups = np.repeat(np.asarray(batch.column("group")), lengths)
        if len(values):
            order = np.lexsort((values, groups))
            values, groups = values[order], groups[order]
            first = np.flatnonzero(np.concatenate([[True], (values[1:] != values[:-1]) | (groups[1:] != groups[:-1])]))
            yield pa.RecordBatch.from_arrays([groups[first], values[first], np.diff(np.append(first, len(values)))], ["group", "element", "uses"])


def _difference_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for own, common in zip(batch.column("shingles"), batch.column("reference")):
            common = np.asarray(common.values, dtype=np.int64) if common.is_valid else np.zeros(0, np.int64)
            found.append(np.setxor1d(np.frombuffer(own.as_buffer(), np.int64), common, assume_unique=True))
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        sizes = pa.array([len(own.as_buffer()) // 8 for own in batch.column("shingles")], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in ("group", "id", "component")), sizes,
             pa.ListArray.from_arrays(ends, np.concatenate(found) if found else np.zeros(0, np.int64))],
            ["group", "id", "component", "n", "differences"],
        )


def choices(sizes: list[int], spare: int, limit: int = CHOICES) -> list[list[int]] | None:
    """All ways to leave out parts of the given sizes, ``spare`` in total at most; None if there are more than ``limit``."""
    found: list[tuple[int, list[int]]] = [(0, [])]
    for place, size in enumerate(sizes):
        found += [(total + size, [*left, place]) for total, left in found if total + size <= spare]
        if len(found) > limit:
            return None
    return [left for _, left in found]


def _post_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys under which each set meets possible partners, with the most that both can have in common there.

    The keys stand for whole choices, or for single differences from the rarest on."""
    for batch in batches:
        rows, keys, whole, many, common = [], [], [], [], []
        for row, (parts, needed) in enumerate(zip(batch.column("parts").to_pylist(), batch.column("needed").to_pylist())):
            parts = sorted((part["uses"], part["holders"], part["size"]) for part in parts)
            codes = mix(np.array([holders for _, holders, _ in parts], dtype=np.int64).view(np.uint64))
            sizes = np.array([size for _, _, size in parts])
            total = int(sizes.sum())
            ways = choices(sizes.tolist(), total - needed)
            behind = total - np.cumsum(sizes) + sizes
            single = np.flatnonzero(behind >= needed)
            keys += [codes.sum() - codes[left].sum() for left in ways or ()] + list(codes[single])
            common += [total - int(sizes[left].sum()) for left in ways or ()] + behind[single].tolist()
            whole += [True] * len(ways or ()) + [False] * len(single)
            rows += [row] * (len(keys) - len(rows))
            many += [ways is None] * (len(keys) - len(many))
        taken = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name).take(taken) for name in ("group", "id", "component", "weight")),
             pa.array(np.array(keys, dtype=np.uint64).view(np.int64)), pa.array(whole, pa.bool_()), pa.array(many, pa.bool_()), pa.array(common, pa.int64())],
            ["group", "id", "component", "weight", "key", "whole", "many", "common"],
        )


def _with_partners(sets: DataFrame) -> DataFrame:
    """Sets that some set of another component could be linked with, judged by weights alone.

    A set of weight w and reach r can be linked with one of weight v and reach s only if w <= s and v <= r."""
    main = F.col("component") == F.col("main")
    bounds = sets.groupBy("group").agg(
        F.min("weight").alias("lightest"), F.max("reach").alias("farthest"),
        F.min(F.when(~main, F.col("weight"))).alias("lightest_other"), F.max(F.when(~main, F.col("reach"))).alias("farthest_other"),
    )
    return sets.drop("lightest").join(bounds, "group").withColumn(
        "lightest", F.when(main, F.col("lightest_other")).otherwise(F.col("lightest"))
    ).where(
        (F.col("weight") <= F.when(main, F.col("farthest_other")).otherwise(F.col("farthest"))) & (F.col("lightest") <= F.col("reach"))
    ).drop("farthest", "lightest_other", "farthest_other")


def open_pairs(members: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) that are linked for certain, and pairs a > b that may be, across components of a group.

    ``members`` has group, id and component, one row for each group of an id; ``sets`` has id and shingles,
    distinct 64-bit hashes as bytes. Between them the pairs join all that links inside groups join."""
    rows = stored(members.join(sets, "id").select("group", "id", "component", "shingles"), "open-sets")
    sizes = rows.groupBy("group").agg(F.count("*").alias("sets"))
    reference = (
        rows.mapInArrow(_usage_batches, "group long, element long, uses long").groupBy("group", "element").agg(F.sum("uses").alias("uses"))
        .join(sizes, "group").where("2 * uses > sets").groupBy("group").agg(F.collect_list("element").alias("reference"))
    )
    described = stored(
        rows.join(reference, "group", "left").mapInArrow(
            _difference_batches, "group long, id long, component long, n long, differences array<long>"
        ).withColumn("weight", (100 + percent) * F.size("differences").cast("long") - (100 - percent) * F.col("n")), "differences",
    )
    best = described.groupBy("group").agg(F.min(F.struct("weight", "id", "component")).alias("best"))
    near = F.col("weight") + F.col("best.weight") <= 0
    labelled = described.join(best, "group")
    sure = labelled.where(near & (F.col("id") != F.col("best.id"))).select(F.col("id").alias("a"), F.col("best.id").alias("b"))
    labelled = labelled.withColumn("component", F.when(near, F.col("best.component")).otherwise(F.col("component")))
    labelled = stored(labelled.drop("best"), "labelled-differences")

    single = labelled.select("group", "id", "component", F.explode("differences").alias("element"))
    shared = single.groupBy("group", "element").agg(
        F.count("*").alias("uses"), F.bit_xor(F.xxhash64("id")).alias("holders"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low <> high").drop("low", "high")
    parts = (
        single.join(shared, ["group", "element"]).groupBy("group", "id", "uses", "holders").agg(F.count("*").alias("size"))
        .groupBy("group", "id").agg(F.collect_list(F.struct("uses", "holders", "size")).alias("parts"), F.sum("size").alias("shareable"))
    )
    scale = 2 * (100 + percent)
    main = labelled.groupBy("group", "component").count().groupBy("group").agg(F.max(F.struct("count", "component"))["component"].alias("main"))
    candidates = stored(
        labelled.select("group", "id", "component", "weight").join(parts, ["group", "id"]).join(main, "group")
        .withColumn("reach", scale * F.col("shareable") - F.col("weight")), "shareable-differences",
    )
    for _ in range(2):
        candidates = _with_partners(candidates)
    needed = F.greatest(F.lit(1), F.ceil((F.col("weight") + F.col("lightest")) / scale)).cast("long")
    posts = stored(
        candidates.select("group", "id", "component", "weight", "parts", needed.alias("needed")).mapInArrow(
            _post_batches, "group long, id long, component long, weight long, key long, whole boolean, many boolean, common long"
        ), "posted-differences",
    )
    meet = posts.alias("one").join(posts.alias("other"), ["group", "key", "whole"]).where(
        (F.col("one.id") > F.col("other.id")) & (F.col("one.component") != F.col("other.component"))
        & (F.col("one.weight") + F.col("other.weight") <= scale * F.least("one.common", "other.common"))
        & (F.col("whole") | F.col("one.many") | F.col("other.many"))
    )
    return sure, meet.select(F.col("one.id").alias("a"), F.col("other.id").alias("b")).distinct()
