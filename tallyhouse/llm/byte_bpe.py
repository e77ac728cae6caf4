"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

A rank file lists byte strings and their ranks. Each byte is mapped to one visible character, each
string becomes a sentencepiece piece scored by its negative rank, and normalisation is switched off,
so sentencepiece merges exactly as the ranks say. Texts are split by a pattern and each match is
encoded on its own; ids are decoded by the inverse mapping.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.wordhash import chunks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Known matches kept in a Python worker; it starts anew beyond that.
MEMORY = 300_000
#: Any 256 characters that are neither white space nor sentencepiece's own marks.
BYTE_CHARACTERS = "".join(chr(0x4E00 + byte) for byte in range(256))


def read_ranks(rank_file: bytes) -> list[bytes]:
    """The byte strings of a rank file in the order of their ranks, which run from 0 without gaps."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[token] for token in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    return tokens


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _mapped(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TABLE)


_BYTE_TABLE = dict(enumerate(BYTE_CHARACTERS))


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks; the id after the last is unknown."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [
        _message(1, _message(1, _mapped(token).encode()) + b"\x15" + struct.pack("<f", -rank) + _number(3, normal))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_message(1, _message(1, b"<unk>") + b"\x15" + struct.pack("<f", 0) + _number(3, unknown)))
    trainer = _number(3, bpe) + _number(4, len(pieces)) + _number(40, len(tokens))
    no_prefix, keep_spaces, no_escapes = _number(3, 0), _number(4, 0), _number(5, 0)
    return b"".join(pieces) + _message(2, trainer) + _message(3, _message(1, b"identity") + no_prefix + keep_spaces + no_escapes)


class ByteBpe:
    """Encoder and decoder for one rank file and one split pattern."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        self.tokens = read_ranks(rank_file)
        self.whole = {token: struct.pack("<I", rank) for rank, token in enumerate(self.tokens)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(self.tokens))
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each whole text."""
        split = [self.split(text) for text in texts]
        new = list(set().union(*split).difference(self.known))
        hard = [match for match in new if match.encode() not in self.whole]
        self.known.update((match, self.whole[match.encode()]) for match in set(new).difference(hard))
        encoded = self.model.encode([_mapped(match.encode()) for match in hard], num_threads=1)
        self.known.update((match, array("I", ids).tobytes()) for match, ids in zip(hard, encoded))
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, matches)), "<u4") for matches in split]
        if len(self.known) > MEMORY:
            self.known = {}
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for; a text's ids give the text's UTF-8 bytes."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _codec(rank_file: bytes, pattern: str) -> ByteBpe:
    """One codec per Python worker, made by its first task."""
    return ByteBpe(rank_file, pattern)


def _encode_batches(rank_file: bytes, pattern: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file, pattern)
        for batch in chunks(batches, "text"):
            ids = codec.encode([text or "" for text in batch.column("text").to_pylist()])
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = pa.array(np.concatenate(ids).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(ends, values)], ["id", "ids"])
    return run


def _decode_batches(rank_file: bytes, pattern: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file, pattern)
        for batch in batches:
            decoded = [codec.decode(np.asarray(ids.values)) if ids.is_valid else None for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("ids"), pa.array(decoded, pa.binary())], ["id", "ids", "decoded"]
            )
    return run


def encode_texts(
    docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text", pattern: str = PATTERN,
) -> DataFrame:
    """The id of every document and ``ids``, the token ids of its whole text.

    ``rank_file`` holds the contents of a rank file: a base64 byte string and its rank on each line.
    A null or empty text has no ids. Strings of special tokens are ordinary text."""
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _encode_batches(rank_file, pattern), f"id {kind}, ids array<int>"
    ).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, rank_file: bytes, id_col: str = "doc_id", pattern: str = PATTERN) -> DataFrame:
    """Adds ``decoded``, the bytes that the column ``ids`` stands for; null ids stay null."""
    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(F.col(id_col).alias("id"), "ids").mapInArrow(
        _decode_batches(rank_file, pattern), f"id {kind}, ids array<int>, decoded binary"
    ).withColumnRenamed("id", id_col)
