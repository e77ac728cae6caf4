"""Test passages in training texts, found through an FM-index of each shard of the corpus.

``index_texts`` cuts the documents into shards of a few megabytes and indexes the words of each. The
index is a table of its own: one that was written once can be asked again when new tests appear, without
reading the texts. ``find_items`` turns test items into phrases, runs a backward search for all of them in
each shard, locates the occurrences and merges them into the spans to remove.

Phrases go to the shards in blocks of bounded size, so neither table has to fit anywhere. No document is
compared with a test item, and copies of either cost no more than other rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.fm_index import PhraseIndex
from tallyhouse.llm.shared import stored
from tallyhouse.llm.wordhash import chunks, words_of

SHARD_BYTES = 1 << 21
#: Phrases that are sent to the shards at once.
BLOCK_PHRASES = 100_000
#: Words are made of letters and digits of ASCII and of all other characters beyond it.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 32
    for batch in chunks(batches, "text", SHARD_BYTES):
        words = words_of(batch.column("text"), lower=True, word_bytes=LETTERS)
        index = PhraseIndex.build(words.hashes, words.first)
        ends = np.array([0, len(batch)], dtype=np.int32)
        arrays = (index.vocabulary, index.levels, index.marks, index.kept)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([shard]), pa.ListArray.from_arrays(ends, batch.column("id")),
                pa.ListArray.from_arrays(ends, np.diff(words.first)), *(pa.array([x.tobytes()], pa.binary()) for x in arrays),
            ],
            ["shard", "ids", "n_words", "vocabulary", "levels", "marks", "kept"],
        )
        shard += 1


def index_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """An FM-index for each shard of the documents: their ids and word counts, and the index's arrays.

    The shards depend on how the rows are read, so write the table before using it more than once."""
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _index_batches,
        f"shard long, ids array<{kind}>, n_words array<long>, vocabulary binary, levels binary, marks binary, kept binary",
    )


def _phrase_batches(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words = words_of(batch.column("text"), lower=True, word_bytes=LETTERS)
            counts = np.diff(words.first)
            short = np.flatnonzero((counts > 0) & (counts < window))
            starts = np.concatenate([words.run_starts(window), words.first[short]])
            lengths = np.concatenate([np.full(len(starts) - len(short), window), counts[short]])
            owner = np.searchsorted(words.first, starts, side="right") - 1
            at = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("item").take(pa.array(owner)), pa.array(words.span_hashes(starts, starts + lengths).view(np.int64)),
                    pa.ListArray.from_arrays(ends, words.hashes[at].view(np.int64)),
                ],
                ["item", "phrase", "words"],
            )
    return run


def _search_batches(phrases: pa.Table):
    """For each document with occurrences, the spans of words that they cover and the phrases."""
    keys = np.asarray(phrases.column("phrase"), dtype=np.int64)
    rows = phrases.column("words").combine_chunks()
    lengths = np.diff(np.asarray(rows.offsets)).astype(np.int64)
    wanted = np.zeros((len(keys), lengths.max(initial=1)), dtype=np.uint64)
    wanted[np.arange(wanted.shape[1]) < lengths[:, None]] = np.asarray(rows.flatten(), dtype=np.int64).view(np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in range(batch.num_rows):
                counts = np.asarray(batch.column("n_words")[shard].values)
                vocabulary, levels, marks, kept = (
                    np.frombuffer(batch.column(name)[shard].as_buffer(), kind)
                    for name, kind in (("vocabulary", np.uint64), ("levels", np.uint64), ("marks", np.uint64), ("kept", np.int64))
                )
                length = int(counts.sum()) + len(counts)
                index = PhraseIndex(length, vocabulary, levels.reshape(-1, length // 64 + 1), marks, kept)
                phrase, at = index.find(wanted, lengths)
                edges = np.bincount(at, minlength=length + 1) - np.bincount(at + lengths[phrase], minlength=length + 1)
                covered = np.cumsum(edges) > 0
                change = np.flatnonzero(np.diff(covered, prepend=False))
                starts, ends = change[::2], change[1::2]
                first = np.concatenate([[0], np.cumsum(counts + 1)])
                span_of, hit_of = (np.searchsorted(first, x, side="right") - 1 for x in (starts, at))
                hits = np.unique(np.stack([hit_of, phrase], axis=1), axis=0)
                docs = np.unique(span_of)
                spans = pa.StructArray.from_arrays([pa.array(starts - first[span_of]), pa.array(ends - first[span_of])], ["start", "end"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("shard").take(pa.array(np.full(len(docs), shard))), pa.array(docs.astype(np.int32)),
                        pa.ListArray.from_arrays(np.searchsorted(span_of, np.append(docs, len(first))).astype(np.int32), spans),
                        pa.ListArray.from_arrays(np.searchsorted(hits[:, 0], np.append(docs, len(first))).astype(np.int32), keys[hits[:, 1]]),
                    ],
                    ["shard", "place", "spans", "phrases"],
                )
    return run


def _merged(spans: str) -> Column:
    """Sorted spans with those that touch or overlap joined."""
    none = F.array().cast("array<struct<start:long,end:long>>")

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        apart = F.when(F.size(done) == 0, True).otherwise(span["start"] > last["end"])
        return F.when(apart, F.concat(done, F.array(span))).otherwise(F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))

    return F.when(F.size(spans) == 1, F.col(spans)[0]).otherwise(F.aggregate(F.array_sort(F.flatten(spans)), none, add))


def find_items(
    index: DataFrame, items: DataFrame, item_col: str = "item_id", text_col: str = "text", window: int = 10, id_col: str = "doc_id",
) -> DataFrame:
    """One row per indexed document: its id, ``n_words``, ``spans`` and ``items``.

    Words are runs of letters and digits, with A to Z lower-cased, and of any characters beyond ASCII. Every
    ``window`` consecutive words of an item are a phrase; an item with fewer words is one as a whole, and one
    without words, or with a null text, has none. ``spans`` holds the merged word ranges (start, end exclusive)
    that phrases cover in the document, and ``items`` the ids, as text and sorted, of the items they come from.
    Items with the same id count as one; items with a null id mark words but are not listed. Repeated documents
    are returned each; documents without words have no spans."""
    phrases = stored(
        items.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
        .mapInArrow(_phrase_batches(window), "item string, phrase long, words array<long>"), "test-phrases",
    )
    distinct = stored(phrases.groupBy("phrase").agg(F.first("words").alias("words")), "distinct-phrases")
    blocks = max(1, -(-distinct.count() // BLOCK_PHRASES))
    found = [
        index.mapInArrow(
            _search_batches(distinct.where(F.pmod("phrase", F.lit(blocks)) == block).toArrow()),
            "shard long, place int, spans array<struct<start:long,end:long>>, phrases array<long>",
        )
        for block in range(blocks)
    ]
    found = stored(reduce(DataFrame.union, found), "occurrences")
    named = phrases.where("item is not null").select("phrase", "item").distinct()
    sources = (
        found.select("shard", "place", F.explode("phrases").alias("phrase")).join(named, "phrase")
        .groupBy("shard", "place").agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    spans = found.groupBy("shard", "place").agg(F.collect_list("spans").alias("spans")).withColumn("spans", _merged("spans"))
    docs = index.select("shard", F.posexplode(F.arrays_zip("ids", "n_words")).alias("place", "doc"))
    return docs.join(spans, ["shard", "place"], "left").join(sources, ["shard", "place"], "left").select(
        F.col("doc.ids").alias(id_col), F.col("doc.n_words").alias("n_words"),
        F.coalesce("spans", F.array().cast("array<struct<start:long,end:long>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
