"""Duplicate passages by relative Lempel-Ziv parsing against an index of reference blocks.

Every document is cut greedily into factors: a factor is the longest run of windows that share one
anchor, the smallest hashed word n-gram inside the window. Equal windows always have equal anchors,
so the anchors index all text of the corpus as reference blocks without comparing documents pair by
pair. A factor whose anchor occurs once anywhere is new text. A factor that equals every block under
its anchor is a duplicate as a whole. Where blocks under one anchor differ, a match ends inside a
factor; one copy of each such block is then checked window by window, which finds the exact factor
boundaries. The work and the rows shuffled follow the number of different blocks, not the number of
copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.shared import stored
from tallyhouse.llm.wordhash import Words, chunks, words_of

ANCHOR_WORDS = 10


def factors(words: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window and number of windows of each factor, the word position of its anchor, and its part.

    Windows that start 64 words or more before their anchor form parts of their own, so that a factor's
    windows always fit the bits of a number."""
    starts = words.run_starts(window)
    if not len(starts):
        return starts, starts, starts, starts
    grams = words.span_hashes(np.arange(len(words.hashes) - anchor + 1), np.arange(anchor, len(words.hashes) + 1))
    smallest, width, wanted = np.arange(len(grams)), 1, window - anchor + 1
    while width < wanted:  # the leftmost smallest n-gram of doubling stretches
        step = min(width, wanted - width)
        left, right = smallest[: len(smallest) - step], smallest[step:]
        smallest, width = np.where(grams[left] <= grams[right], left, right), width + step
    chosen = smallest[starts]
    part = (chosen - starts) // 64
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1) | (part[1:] != part[:-1])
    begin = np.flatnonzero(new)
    return starts[begin], np.diff(np.append(begin, len(starts))), chosen[begin], part[begin]


def _factor_batches(window: int, anchor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words = words_of(batch.column("text"))
            starts, counts, anchors, parts = factors(words, window, anchor)
            text = np.searchsorted(words.first, starts, side="right") - 1
            owner = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(owner), batch.column("row").take(owner),
                    pa.array((starts - words.first[text]).astype(np.int32)), pa.array(counts.astype(np.int32)),
                    pa.array(words.span_hashes(anchors, anchors + anchor).view(np.int64) + parts),
                    pa.array(words.span_hashes(starts, starts + counts + window - 1).view(np.int64)),
                ],
                ["id", "row", "start", "windows", "anchor", "block"],
            )
    return run


def _marks(batch: pa.RecordBatch) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Text index of each mark, and the marks' fields."""
    marks = batch.column("marks")
    lengths = np.asarray(pc.list_value_length(marks).fill_null(0))
    flat = marks.flatten()
    return np.repeat(np.arange(len(marks)), lengths), {f.name: np.asarray(flat.field(f.name)) for f in flat.type}


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of ``counts`` windows: the run and the place in it of every window."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)


def _window_batches(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words = words_of(batch.column("text"))
            text, marks = _marks(batch)
            which, place = _spread(marks["windows"])
            starts = words.first[text[which]] + marks["start"][which] + place
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(words.span_hashes(starts, starts + window).view(np.int64)),
                    pa.array(marks["block"][which]), pa.array(place.astype(np.int32)), pa.array(marks["copies"][which]),
                ],
                ["window", "block", "place", "copies"],
            )
    return run


def _keep_batches(window: int):
    """The words outside all marked windows, joined by one space."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words = words_of(batch.column("text"))
            n = len(words.hashes)
            text, marks = _marks(batch)
            which, place = _spread(marks["windows"])
            marked = (marks["repeated"][which] >> place) & 1 == 1
            starts = (words.first[text[which]] + marks["start"][which] + place)[marked]
            edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + window, minlength=n + 1)
            keep = np.cumsum(edges[:n]) == 0
            kept_before = np.concatenate([[0], np.cumsum(keep)])[words.first]
            begins, ends = words.starts[keep], words.ends[keep]
            last = np.zeros(len(begins), dtype=bool)
            last[kept_before[1:][np.diff(kept_before) > 0] - 1] = True
            data = np.append(words.data, np.uint8(32))
            data[ends[~last]] = 32
            sizes = np.concatenate([[0], np.cumsum(ends - begins + ~last)])
            edges = np.zeros(len(data) + 1, dtype=np.int8)
            edges[begins] += 1
            np.subtract.at(edges, ends + ~last, 1)
            out = data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
            kept = pa.LargeStringArray.from_buffers(
                len(batch), pa.py_buffer(sizes[kept_before].astype(np.int64)), pa.py_buffer(out)
            )
            counts = np.diff(words.first)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("data"), pa.array(counts), pa.array(counts - np.diff(kept_before)), kept.cast(pa.string()),
                ],
                ["data", "n_words", "n_removed", "kept_text"],
            )
    return run


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35, carry: tuple[str, ...] = (),
) -> DataFrame:
    """Every document without the words of its repeated passages.

    Words are runs of characters other than white space. A window is ``window`` consecutive words of
    one document; it is repeated if the same words also start anywhere else in the corpus, the same
    document included. Every word inside a repeated window goes, judged on the input, so no copy of a
    passage stays. Returns the id, ``n_words``, ``n_removed`` and ``kept_text``, the other words
    joined by one space, besides the columns named in ``carry``. A null or empty text has no words and an empty ``kept_text``; a text shorter
    than a window stays whole. Repeated rows repeat each other.
    """
    texts = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(id_col).cast("string")), F.lit("")).alias("id"),
        F.xxhash64(F.col(id_col).cast("string"), F.col(text_col)).alias("row"), F.col(text_col).alias("text"),
        F.struct(id_col, *carry).alias("data"),
    )
    blocks = stored(
        texts.drop("data").mapInArrow(
            _factor_batches(window, min(ANCHOR_WORDS, window)),
            "id string, row long, start int, windows int, anchor long, block long",
        ), "factors",
    )
    anchors = stored(
        blocks.groupBy("anchor").agg(
            F.count("*").alias("uses"), (F.min("block") != F.max("block")).alias("differ")
        ).where("uses > 1").select("anchor", "differ"), "anchors",
    )
    known = stored(blocks.join(anchors, "anchor").drop("anchor"), "known-factors")

    different = known.where("differ").groupBy("block").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "row", "start", "windows")).alias("at")
    )
    checked = stored(
        different.groupBy("at.id", "at.row").agg(
            F.collect_list(F.struct("at.start", "at.windows", "block", "copies")).alias("marks")
        ), "blocks-to-check",
    )
    windows = stored(
        texts.join(checked, ["id", "row"]).select("text", "marks")
        .mapInArrow(_window_batches(window), "window long, block long, place int, copies long"), "windows",
    )
    repeated = stored(windows.groupBy("window").agg(F.sum("copies").alias("uses")).where("uses > 1").select("window"), "repeated-windows")
    bounds = stored(
        windows.join(repeated, "window", "left_semi").groupBy("block")
        .agg(F.expr("bit_or(shiftleft(1L, place))").alias("repeated")), "factor-bounds",
    )
    whole = known.where("not differ").select("id", "row", "start", "windows", F.lit(-1).cast("long").alias("repeated"))
    partly = known.where("differ").join(bounds, "block").select("id", "row", "start", "windows", "repeated")
    spans = stored(
        whole.union(partly).groupBy("id", "row")
        .agg(F.collect_set(F.struct("start", "windows", "repeated")).alias("marks")), "duplicate-spans",
    )
    kept = texts.join(spans, ["id", "row"], "left").select("text", "marks", "data")
    return kept.mapInArrow(
        _keep_batches(window),
        f"data {kept.schema['data'].dataType.simpleString()}, n_words long, n_removed long, kept_text string",
    ).select("data.*", "n_words", "n_removed", "kept_text")
