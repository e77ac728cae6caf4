"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

Documents are compared as sets of word shingles. Documents with equal sets form a class at once.
One document of each class gets a fast similarity sketch: rounds of hashing throw every shingle
into a bin, earlier rounds win, and after as many rounds as there are bins each further round fills
one fixed bin, so every coordinate is filled and estimates concentrate as with independent hashes.
Bands of coordinates give buckets, buckets give candidate pairs, and each pair is confirmed on the
full shingle sets.

A bucket of at most ``SMALL_BUCKET`` documents yields all its pairs. A larger one is first compared
with a hub, the document that shares most buckets with the others, which joins most of it into one
component. Pairs inside a component need no comparison. Documents that stay apart are compared only with
those that share enough of what sets them apart from the others (``differences``), so the comparisons grow
with the documents and not with the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import components
from tallyhouse.llm.differences import open_pairs
from tallyhouse.llm.shared import stored
from tallyhouse.llm.wordhash import Words, chunks, mix, words_of

BANDS = 32
ROWS = 7
SMALL_BUCKET = 8
EMPTY = np.uint64(2**64 - 1)


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and the index of each text's first.

    A text with fewer words than a shingle has its whole word sequence as its only one."""
    starts, hashes = words.run_hashes(length)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < length))
    first = np.searchsorted(starts, words.first)
    whole = words.span_hashes(words.first[short], words.first[short + 1])
    hashes = np.insert(hashes, first[short], whole)
    first = first + np.searchsorted(short, np.arange(len(first)))
    for a, b in zip(first[:-1], first[1:]):
        hashes[a:b].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][first[:-1] < len(hashes)]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[first]


def similarity_sketches(values: np.ndarray, first: np.ndarray, bins: int) -> np.ndarray:
    """Fast similarity sketch of each set: one row of ``bins`` filled coordinates per set.

    ``values[first[i]:first[i + 1]]`` are the elements of set i. Sets without elements stay unfilled."""
    sketches = np.full((len(first) - 1, bins), EMPTY)
    flat = sketches.reshape(-1)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    open_sets = np.diff(first) > 0
    for turn in range(2 * bins):
        drawn = mix(values + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = (drawn >> np.uint64(32)) % np.uint64(bins) if turn < bins else np.uint64(turn - bins)
        rank = (np.uint64(turn) << np.uint64(32)) | (drawn & np.uint64(0xFFFFFFFF))
        np.minimum.at(flat, owner * bins + place.astype(np.int64), rank)
        waiting = np.flatnonzero(open_sets)
        full = waiting[(sketches[waiting] != EMPTY).all(axis=1)]
        if len(full):
            open_sets[full] = False
            rest = open_sets[owner]
            values, owner = values[rest], owner[rest]
            if not len(values):
                break
    return sketches


def _band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    rows = sketches.reshape(len(sketches), bands, -1)
    weights = mix(np.arange(1, rows.shape[2] + 1, dtype=np.uint64)) | np.uint64(1)
    mixed = (mix(rows) * weights).sum(axis=2, dtype=np.uint64)
    return mix(mixed + np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def _sketch_batches(length: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            values, first = shingle_sets(words_of(batch.column("text"), lower=True), length)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(salt)))]) for salt in (1, 2)]
            left, right = ((s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums)
            keys = _band_keys(similarity_sketches(values, first, bands * rows), bands)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array(np.diff(first)), pa.array(left), pa.array(right),
                    pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.reshape(-1)),
                ],
                ["id", "n_shingles", "left", "right", "bands"],
            )
    return run


def _set_batches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            values, first = shingle_sets(words_of(batch.column("text"), lower=True), length)
            sets = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(first) - 1, [None, pa.py_buffer(8 * first.astype(np.int64)), pa.py_buffer(values)]
            )
            yield pa.RecordBatch.from_arrays([batch.column("id"), sets.cast(pa.binary())], ["id", "shingles"])
    return run


def _confirm_batches(percent: int):
    """Whether 100 * |a and b| >= percent * |a or b|."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.sort(np.concatenate([a, b]), kind="stable")
                shared = np.count_nonzero(both[1:] == both[:-1])
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())], ["a", "b", "linked"]
            )
    return run


def _pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct pairs a > b from two tables of (bucket, id)."""
    return (
        left.select("bucket", F.col("id").alias("x")).join(right.select("bucket", F.col("id").alias("y")), "bucket")
        .where("x <> y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()
    )


def _hubs(large: DataFrame) -> DataFrame:
    """Two hubs for each large bucket: its best document, and the best that one of its documents meets anywhere."""
    met = large.groupBy("id").agg(F.struct(F.sum("size").alias("met"), (-F.col("id")).alias("order")).alias("rank"))
    met = stored(met, "bucket-ranks")
    inner = stored(
        large.join(met, "id").groupBy("bucket").agg(F.max("rank").alias("top")), "bucket-hubs"
    )
    reach = stored(
        large.select("bucket", "id").join(inner, "bucket").groupBy("id").agg(F.max("top").alias("top")), "hub-reach"
    )
    outer = large.select("bucket", "id").join(reach, "id").groupBy("bucket").agg(F.max("top").alias("top"))
    return stored(
        outer.join(inner.withColumnRenamed("top", "own"), "bucket")
        .select("bucket", (-F.col("top.order")).alias("hub"), (-F.col("own.order")).alias("inner_hub")), "bucket-hubs",
    )


def _still_apart(large: DataFrame, hubs: DataFrame, found: DataFrame) -> DataFrame:
    """Rows (group, id, component) of the groups that hold more than one component.

    A group is made of all buckets with the same hub, so any two documents of a bucket share one."""
    grouped = large.join(hubs, "bucket").select(F.col("hub").alias("group"), "id").distinct()
    members = stored(grouped.join(found, "id", "left").withColumn("component", F.coalesce("component", "id")), "group-components")
    apart = members.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return members.join(apart, "group", "left_semi").select("group", "id", "component")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85, shingle_words: int = 5,
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs of characters other than white space, with A to Z lower-cased. Two documents are
    linked if 100 times their common shingles are at least ``percent`` times their shingles together;
    ``component_id`` is the smallest id reachable over links, and the document with that id is kept.
    A document without words, or with a null text, has no shingles, is linked with nothing and is
    kept. Repeated rows share a component. Ids are integers; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(
        texts.mapInArrow(
            _sketch_batches(shingle_words, BANDS, ROWS),
            "id long, n_shingles long, left long, right long, bands array<long>",
        ), "sketches",
    )
    same = ["n_shingles", "left", "right"]
    some = sketches.where("n_shingles > 0 and id is not null")
    classes = stored(some.groupBy(*same).agg(F.min("id").alias("class"), F.count("*").alias("copies")), "classes")
    firsts = classes.select(F.col("class").alias("id"), *same)
    members = some.join(firsts, ["id", *same], "left_semi").dropDuplicates(["id"]).select("id", F.explode("bands").alias("bucket"))
    sizes = stored(members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket-sizes")
    buckets = stored(members.join(sizes, "bucket"), "buckets")
    large = buckets.where(F.col("size") > SMALL_BUCKET)
    small, hubs = buckets.where(F.col("size") <= SMALL_BUCKET), _hubs(large)
    asked = hubs.select("bucket", F.explode(F.array("hub", "inner_hub")).alias("id"))
    pairs = stored(_pairs(small, small).union(_pairs(large, asked)).distinct(), "pairs")
    wanted = stored(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "compared-ids")
    sets = stored(
        texts.join(wanted, "id", "left_semi").dropDuplicates(["id"])
        .mapInArrow(_set_batches(shingle_words), "id long, shingles binary"), "shingles",
    )

    def compared(pairs: DataFrame) -> DataFrame:
        a, b = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
        alike = 100 * F.least(*map(F.length, ("set_a", "set_b"))) >= percent * F.greatest(*map(F.length, ("set_a", "set_b")))
        return stored(
            pairs.join(a, "a").join(b, "b").where(alike).select("a", "b", "set_a", "set_b")
            .mapInArrow(_confirm_batches(percent), "a long, b long, linked boolean"), "compared",
        )

    links = compared(pairs).where("linked").select("a", "b")
    found = components(links)
    sure, more = open_pairs(_still_apart(large, hubs, found), sets, percent)
    links = stored(sure.union(compared(stored(more.join(pairs, ["a", "b"], "left_anti"), "pairs")).where("linked").select("a", "b")), "links")
    if not links.isEmpty():
        found = components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).union(links))
    found = found.select(F.col("id").alias("class"), "component")
    copies = stored(
        classes.join(found, "class", "left").where("copies > 1 or component is not null")
        .select(*same, F.coalesce("component", "class").alias("component")), "components",
    )
    return (
        sketches.drop("bands").join(copies, same, "left")
        .select(
            F.col("id").alias(id_col), "n_shingles",
            F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component_id"),
        )
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )
