"""Packing of token sequences by a configuration linear program over their lengths.

Only the histogram of lengths, at most one count per possible length, reaches the Spark driver. A
configuration is a multiset of lengths that fits one sequence. The linear program asks for the
fewest configurations that cover every length as often as it occurs. Multiplicative weights solve
it: each turn prices the lengths by how little they are covered, a knapsack dynamic program finds
the most valuable configuration, and the weights of its lengths shrink. The solution is rounded
down to whole sequences and the pieces left over are placed by best fit. The plan is a short list of
ranges of pieces of one length, so every piece finds its place without meeting the others.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.places import with_places
from tallyhouse.llm.wordhash import chunks

TURNS = 600
#: How fast the weight of a length falls as it is covered.
STEP = 0.3
#: Known words kept in a Python worker; it starts anew beyond that.
MEMORY = 1_000_000
#: Bytes of text whose words are looked up together.
SLICE_BYTES = 1 << 21
_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
# Any ASCII mark but the apostrophe, which may belong to the letters around it.
_LETTER_THEN_MARK = r"([A-Za-zÀ-ÖØ-öø-ÿ])([!-&(-/:-@\[-`{-~])"


def best_configuration(lengths: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """How often each length occurs in the most valuable multiset with a sum of at most ``capacity``.

    ``lengths`` ascend."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    usable = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        n = usable[room]
        if n:
            reached = best[room - lengths[:n]] + values[:n]
            top = int(reached.argmax())
            best[room], choice[room] = reached[top], top
    taken, room = np.zeros(len(lengths), dtype=np.int64), capacity
    while choice[room] >= 0:
        taken[choice[room]] += 1
        room -= lengths[choice[room]]
    return taken


def solve_configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Configurations and how often to use each, scaled so that half of the lengths are fully covered."""
    covered, weights = np.zeros(len(lengths)), np.ones(len(lengths))
    used: dict[bytes, float] = {}
    for _ in range(TURNS):
        taken = best_configuration(lengths, lengths * weights, capacity)
        inside = taken > 0
        amount = (counts[inside] / taken[inside]).min()
        covered += amount * taken
        weights *= np.exp(-STEP * amount * taken / counts)
        weights /= weights.max()
        used[taken.tobytes()] = used.get(taken.tobytes(), 0.0) + amount
    scale = float(np.median(covered / counts)) or 1.0
    return [(np.frombuffer(taken, np.int64), amount / scale) for taken, amount in used.items()]


def plan_ranges(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows (length, first piece, pieces in a row in one sequence,
    first sequence, offset in the sequence), in order of length and first piece."""
    if not histogram:
        return np.zeros((0, 5), dtype=np.int64)
    lengths = np.array(sorted(histogram), dtype=np.int64)
    left = np.array([histogram[length] for length in lengths.tolist()], dtype=np.int64)
    placed, ranges, sequences = np.zeros(len(lengths), dtype=np.int64), [], 0
    rooms: dict[int, list[tuple[int, int]]] = {}

    def put(which: int, pieces: int, each: int, sequence: int, offset: int) -> None:
        ranges.append((lengths[which], placed[which], each, sequence, offset))
        placed[which] += pieces
        left[which] -= pieces

    def open_room(room: int, sequence: int, many: int) -> None:
        if room >= lengths[0] and many:
            rooms.setdefault(room, []).append((sequence, many))

    solution = solve_configurations(lengths, left.astype(float), capacity)
    for taken, amount in sorted(solution, key=lambda item: -(item[0] @ lengths) * capacity - item[1]):
        inside = np.flatnonzero(taken)
        many = min(int(amount), int((left[inside] // taken[inside]).min()))
        if many:
            offset = 0
            for which in inside.tolist():
                each = int(taken[which])
                put(which, many * each, each, sequences, offset)
                offset += each * int(lengths[which])
            open_room(capacity - offset, sequences, many)
            sequences += many
    for which in range(len(lengths) - 1, -1, -1):
        length = int(lengths[which])
        while left[which]:
            room = min((room for room in rooms if room >= length), default=None)
            if room is None:
                each = min(capacity // length, int(left[which]))
                many = int(left[which]) // each
                put(which, many * each, each, sequences, 0)
                open_room(capacity - each * length, sequences, many)
                sequences += many
                continue
            sequence, many = rooms[room].pop()
            if not rooms[room]:
                del rooms[room]
            use = min(many, int(left[which]))
            put(which, use, 1, sequence, capacity - room)
            open_room(room - length, sequence, use)
            open_room(room, sequence + use, many - use)
    return np.array(sorted(ranges), dtype=np.int64)


def _placing_batches(plan: np.ndarray, length_col: str):
    keys = plan[:, 0] << 44 | plan[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column(length_col), dtype=np.int64)
            places = np.asarray(batch.column("_place"), dtype=np.int64)
            found = plan[np.searchsorted(keys, lengths << 44 | places, side="right") - 1]
            row = places - found[:, 1]
            columns = [batch.column(name) for name in batch.schema.names if name != "_place"]
            names = [name for name in batch.schema.names if name != "_place"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(found[:, 3] + row // found[:, 2]), pa.array(found[:, 4] + row % found[:, 2] * lengths)],
                [*names, "sequence_id", "offset"],
            )
    return run


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to every piece, in as few sequences as can be found.

    Lengths are from 1 to ``capacity``; no piece is dropped or cut, and each sequence is filled
    without gaps from offset 0. Other columns pass through; ``sequence_id`` and ``offset`` are new."""
    placed = with_places(pieces, length_col, "_place")
    histogram = {row[0]: row[1] for row in placed.groupBy(length_col).agg(F.max("_place") + 1).collect()}
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return placed.mapInArrow(
        _placing_batches(plan_ranges(histogram, capacity), length_col), f"{schema}, sequence_id long, offset long"
    )


class WordEncoder:
    """Token ids of words, looked up again when a word returns.

    The tokenizer must drop white space, ignore case and keep letters apart from punctuation. Most new
    words are then Latin letters alone. In lower case they are already normal and go straight to the
    tokenizer's model, which costs a third of a full call."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.forms = {ord(letter): split(letter)[0][0] for letter in "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"}
        self.known: dict[str, bytes] = {}

    def _letters(self, word: str) -> bytes:
        form = word if word.isascii() else word.translate(self.forms)
        return array("I", [token.id for token in self.model.tokenize(form)]).tobytes()

    def encode(self, words: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each word."""
        if len(self.known) > MEMORY:
            self.known = {}
        known = self.known
        ids = list(map(known.get, words))
        new = [i for i, found in enumerate(ids) if found is None]
        other = [i for i in new if not _PLAIN(words[i])]
        for i, found in zip(other, self.tokenizer.encode_batch_fast([words[i] for i in other], add_special_tokens=False)):
            ids[i] = known[words[i]] = array("I", found.ids).tobytes()
        for i in new:
            if ids[i] is None:
                lower = words[i].lower()
                if lower not in known:
                    known[lower] = self._letters(lower)
                ids[i] = known[words[i]] = known[lower]
        return ids


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker, made by its first task."""
    return WordEncoder(tokenizer_json)


def encode_texts(texts: pa.Array, encoder: WordEncoder, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, each text followed by ``end``, and how many each text has.

    Words stay in Arrow; only those that differ become Python objects. Punctuation after a letter is a
    word of its own, so a word that ends a sentence is not encoded apart from the same word elsewhere."""
    words = pc.ascii_split_whitespace(pc.replace_substring_regex(texts.fill_null(""), _LETTER_THEN_MARK, r"\1 \2"))
    coded = words.flatten().dictionary_encode()
    pool = [*encoder.encode(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), np.array([end], dtype="<u4").tobytes()]
    sizes = np.fromiter(map(len, pool), np.int64, len(pool)) // 4
    counts = np.asarray(pc.list_value_length(words), dtype=np.int64)
    codes = np.insert(np.asarray(coded.indices), np.cumsum(counts), len(pool) - 1)
    lengths = sizes[codes]
    begins = np.cumsum(lengths) - lengths
    at = np.repeat((np.cumsum(sizes) - sizes)[codes] - begins, lengths)
    at += np.arange(len(at))
    first = np.cumsum(counts + 1) - counts - 1
    return np.frombuffer(b"".join(pool), "<u4")[at], np.add.reduceat(lengths, first)


def _piece_batches(tokenizer_json: str, end: int, capacity: int):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for batch in chunks(batches, "text", SLICE_BYTES):
            ids, totals = encode_texts(batch.column("text"), encoder, end)
            pieces = -(-totals // capacity)
            owner = np.repeat(np.arange(len(totals)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(totals[owner] - piece * capacity, capacity)
            bounds = np.concatenate([[0], np.cumsum(4 * length)])
            parts = pa.Array.from_buffers(pa.large_binary(), len(owner), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity),
                    pa.array(length), parts.cast(pa.binary()),
                ],
                ["id", "piece", "start", "length", "ids"],
            )
    return run


def token_pieces(
    docs: DataFrame, tokenizer_json: str, end: int, capacity: int, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Token ids of every document, followed by the id ``end``, in pieces of at most ``capacity``.

    Returns the id, ``piece`` from 0, ``start`` (the document's ids before the piece), ``length`` and
    ``ids``, little-endian unsigned 32-bit numbers. Only documents longer than ``capacity`` have more
    than one piece. A null or empty text has the one id ``end``. ``WordEncoder`` says which tokenizers
    fit; strings of special tokens are ordinary text."""
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _piece_batches(tokenizer_json, end, capacity), f"id {kind}, piece int, start long, length long, ids binary"
    ).withColumnRenamed("id", id_col)
