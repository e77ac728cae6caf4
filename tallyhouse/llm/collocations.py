"""Phrases whose words occur together more often than apart, counted over a prefix-free parse.

Every text is cut where the hash of the next few words says so, so equal passages are cut alike wherever
they stand. Chunks overlap by as many words as a phrase can reach beyond its first, and each phrase belongs
to the chunk in which it starts, so none is counted twice or lost. The distinct chunks with the number of
their uses are a dictionary of the corpus; phrases are counted inside it and weighted by the uses. However
often a passage was copied, its phrases are read once. Each phrase keeps one part of the dictionary that holds
it, and only there is it spelled out, however many other parts it occurs in.

Words and pairs are counted first. A longer phrase can only be frequent if all its pairs are, so the others
are left out by a bit table of fixed size. The table lets some infrequent pairs pass, more of them the more
pairs there are, which costs time but changes no count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.shared import stored
from tallyhouse.llm.wordhash import Words, chunks, mix, words_of

#: Words whose hash decides on a cut, and one in how many such hashes is a cut.
TRIGGER_WORDS = 3
PERIOD = 32
#: Phrases that a task counts before it passes the counts on.
COUNTED = 1 << 20
#: Bits of the table of frequent phrases, and of the parts in which it is put together.
TABLE_BITS = 27
PART_BITS = 16
SPELLED_BITS = 20
#: Consecutive chunks in a part of the dictionary.
DICTIONARY_PART_BITS = 15

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_BREAK
_WORD[[0x09, 0x20]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """data[start:end] as a string for each pair; the spans may overlap."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    taken = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(taken)).cast(pa.string())


def _chunk_batches(longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words = words_of(batch.column("text"), lower=True, word_bytes=_WORD)
            cut = np.zeros(len(words.hashes), dtype=bool)
            at, hashes = words.run_hashes(TRIGGER_WORDS)
            cut[at[hashes % np.uint64(PERIOD) == 0]] = True
            cut[words.first[:-1][np.diff(words.first) > 0]] = True
            starts = np.flatnonzero(cut)
            if not len(starts):
                continue
            ends = np.append(starts[1:], len(cut))
            text = np.searchsorted(words.first, starts, side="right") - 1
            reach = np.minimum(ends + longest - 1, words.first[text + 1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("lang").take(pa.array(text)), pa.array((ends - starts).astype(np.int32)),
                    _strings(_LOWER[words.data], words.starts[starts], words.ends[reach - 1]),
                ],
                ["lang", "own", "text"],
            )
    return run


def _passes(table: np.ndarray | None, keys: np.ndarray) -> np.ndarray:
    """Whether the bit table may hold each key; without a table all pass."""
    if table is None:
        return np.ones(len(keys), dtype=bool)
    bit = keys & np.uint64(8 * len(table) - 1)
    return (table[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def phrases_of(batch: pa.RecordBatch, sizes: range, table: np.ndarray | None) -> tuple[Words, np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]:
    """The words of a batch of chunks, each word's chunk, and for each size the first words and keys of the phrases.

    A phrase lies within a piece of its chunk and starts among the chunk's own words. With a table, its pairs must pass."""
    words = words_of(batch.column("text"), word_bytes=_WORD)
    chunk = np.repeat(np.arange(len(batch)), np.diff(words.first))
    own = np.arange(len(chunk)) - words.first[chunk] < np.asarray(batch.column("own"))[chunk]
    language = np.asarray(batch.column("language")).view(np.uint64)[chunk]
    breaks = np.cumsum(_BREAK[words.data], dtype=np.int32)
    joined = (chunk[1:] == chunk[:-1]) & (breaks[words.starts[1:]] == breaks[words.ends[:-1] - 1])

    def keys(at: np.ndarray, size: int) -> np.ndarray:
        return mix(words.span_hashes(at, at + size) ^ language[at])

    if table is not None:
        pairs = np.flatnonzero(joined)
        joined[pairs] = _passes(table, keys(pairs, 2))
    found, whole = [], np.ones(len(chunk), dtype=bool)
    for size in range(1, sizes.stop):
        if size > 1:
            whole = whole[:-1] & joined[size - 2:]
        if size in sizes:
            at = np.flatnonzero(whole & own[:len(whole)])
            found.append((size, at, keys(at, size)))
    return words, chunk, found


def _count_batches(sizes: range, table: np.ndarray | None):
    """Keys of phrases with their uses, added up as far as memory allows, and a part of the dictionary with each."""
    limit = COUNTED

    def added(keys: list[np.ndarray], uses: list[np.ndarray], parts: list[np.ndarray]) -> pa.RecordBatch:
        key, use, part = np.concatenate(keys), np.concatenate(uses), np.concatenate(parts)
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        return pa.RecordBatch.from_arrays(
            [key[first].view(np.int64), np.add.reduceat(use[order], first), part[order[first]]], ["key", "uses", "part"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, uses, parts, held = [], [], [], 0
        for batch in chunks(batches, "text"):
            _, chunk, found = phrases_of(batch, sizes, table)
            weights, part = np.asarray(batch.column("uses")), np.asarray(batch.column("part"))
            for _, at, key in found:
                keys.append(key)
                uses.append(weights[chunk[at]])
                parts.append(part[chunk[at]])
                held += len(at)
            if held > limit:
                yield added(keys, uses, parts)
                keys, uses, parts, held = [], [], [], 0
        if held:
            yield added(keys, uses, parts)
    return run


def _spell_batches(sizes: range, table: np.ndarray, places: np.ndarray):
    """Text of the phrases in the table, most of them only in the part that they are kept with and once in a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = np.zeros(1 << SPELLED_BITS, dtype=np.uint64)
        for batch in chunks(batches, "text"):
            words, chunk, found = phrases_of(batch, sizes, table)
            part = np.asarray(batch.column("part")).view(np.uint64)
            for size, at, keys in found:
                new = np.flatnonzero(_passes(table, keys))
                new = new[_passes(places, keys[new] ^ part[chunk[at[new]]])]
                slot = (keys >> np.uint64(64 - SPELLED_BITS)).astype(np.int64)
                new = new[spelled[slot[new]] != keys[new]]
                new = new[np.unique(keys[new], return_index=True)[1]]
                spelled[slot[new]] = keys[new]
                of = (at[new][:, None] + np.arange(size)).reshape(-1)
                ends = np.arange(0, len(of) + 1, size, dtype=np.int32)
                text = pc.binary_join(pa.ListArray.from_arrays(ends, _strings(words.data, words.starts[of], words.ends[of])), " ")
                yield pa.RecordBatch.from_arrays(
                    [keys[new].view(np.int64), batch.column("lang").take(pa.array(chunk[at[new]])), text], ["key", "lang", "phrase"]
                )
    return run


def _bit_table(frequent: DataFrame) -> np.ndarray:
    """A bit for each key. Its size is fixed, whatever the number of keys."""
    def packed(rows: pa.Table) -> pa.Table:
        bits = np.zeros(1 << PART_BITS, dtype=np.uint8)
        bits[np.asarray(rows.column("bit")) & ((1 << PART_BITS) - 1)] = 1
        part = rows.column("part")[0].as_py()
        return pa.table({"part": pa.array([part]), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    bit = F.col("key").bitwiseAND(F.lit((1 << TABLE_BITS) - 1))
    parts = (
        frequent.select(bit.alias("bit")).distinct().withColumn("part", F.shiftright("bit", PART_BITS))
        .groupBy("part").applyInArrow(packed, "part long, bits binary")
    )
    table = np.zeros((1 << (TABLE_BITS - PART_BITS), 1 << (PART_BITS - 3)), dtype=np.uint8)
    for row in parts.collect():
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(-1)


def spelled_phrases(dictionary: DataFrame, frequent: DataFrame, longest: int) -> DataFrame:
    """Key, lang and phrase of every frequent phrase, about once each. Others may be among them.

    ``frequent`` has keys, each with a part of the dictionary where the phrase occurs."""
    places = frequent.select(F.col("key").bitwiseXOR(F.col("part")).alias("key"))
    run = _spell_batches(range(1, longest + 1), _bit_table(frequent), _bit_table(places))
    return dictionary.mapInArrow(run, "key long, lang string, phrase string")


def frequent_phrases(docs: DataFrame, least: int, longest: int, text_col: str, lang_col: str) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words with at least ``least`` uses in their language, and each language's words.

    Returns tables of lang, words and uses, and of lang and n."""
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    parsed = texts.mapInArrow(_chunk_batches(longest), "lang string, own int, text string")
    distinct = parsed.groupBy("lang", "own", "text").agg(F.count("*").alias("uses"))
    part = F.xxhash64(F.shiftright(F.monotonically_increasing_id(), DICTIONARY_PART_BITS))
    dictionary = stored(distinct.withColumn("part", part), "chunk-dictionary")
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("uses")).alias("n"))
    coded = dictionary.withColumn("language", F.xxhash64("lang"))

    def counted(run: Callable) -> DataFrame:
        found = coded.mapInArrow(run, "key long, uses long, part long")
        uses = found.groupBy("key").agg(F.sum("uses").alias("uses"), F.min("part").alias("part"))
        return stored(uses.where(F.col("uses") >= least), "frequent")

    frequent = counted(_count_batches(range(1, 3), None))
    if longest > 2:
        frequent = frequent.union(counted(_count_batches(range(3, longest + 1), _bit_table(frequent))))
    named = spelled_phrases(coded, frequent, longest).distinct().join(frequent, "key").select("lang", F.split("phrase", " ").alias("words"), "uses")
    return stored(named, "phrases"), totals


def _text(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(
    docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, covered: int = 80, text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words hold together.

    Texts are lower-cased (A to Z), cut into pieces at punctuation and line ends, and those into words at
    spaces and tabs. Candidates have two to ``longest`` words and at least ``least`` occurrences a within
    pieces, overlapping ones included. Cut in two, a candidate scores 2,000,000 * a / (l + r), rounded down,
    with l and r the occurrences of the parts; its weakest cut counts, the first of equal ones. A candidate
    goes if a longer one contains it and has at least ``covered`` percent of its occurrences.

    Returns lang, rank from 1, phrase, a, l, r, n (the language's words) and score. Ties go to more
    occurrences, then to the phrase's bytes. A null language is ``und``; null, empty and wordless texts have
    no words, and no rows come of tables without a frequent phrase. Other columns are ignored."""
    phrases, totals = frequent_phrases(docs, least, longest, text_col, lang_col)
    counts = phrases.select("lang", _text(F.col("words")).alias("part"), "uses")
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda begin: _text(F.slice("words", begin, length))
    )))
    containing = (
        phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "uses")
        .groupBy("lang", "phrase").agg(F.max("uses").alias("longer"))
    )
    wide = "decimal(20,0)"
    candidates = (
        phrases.where(size > 1).withColumn("phrase", _text(F.col("words"))).join(containing, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer").cast(wide) < covered * F.col("uses").cast(wide)))
    )
    cuts = candidates.select("lang", "phrase", F.col("uses").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", _text(F.slice("words", 1, F.col("cut"))).alias("left"),
        _text(F.slice("words", F.col("cut") + 1, F.lit(longest))).alias("right"),
    )
    scored = (
        cuts.join(counts.select("lang", F.col("part").alias("left"), F.col("uses").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("part").alias("right"), F.col("uses").alias("r")), ["lang", "right"])
        .withColumn("score", F.expr(f"2000000 * cast(a as {wide}) div (cast(l as {wide}) + r)"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", place).where(F.col("rank") <= top).join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )
