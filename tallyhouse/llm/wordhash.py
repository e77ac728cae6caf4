"""Vectorised hashes of words and word runs in Arrow batches of whole texts.

A word is a run of characters other than space and the control characters tab to carriage return.
All texts of a batch are hashed together with numpy: a polynomial prefix sum modulo 2**64 gives
the hash of any byte or word run by one subtraction, so no word ever becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
_SEPARATORS = np.array([9, 10, 11, 12, 13, 32])
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[_SEPARATORS] = False
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= 2 * CHUNK_BYTES:
            _powers[base] = known
    return known[:n]


def _run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of codes[start:end] for each pair, independent of where the run lies."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _powers_of(base, len(codes)), out=sums[1:])
    back = _powers_of(pow(base, -1, 2**64), len(codes) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of several texts in a row: byte bounds in ``data``, hashes, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def run_starts(self, length: int) -> np.ndarray:
        """Start words of all runs of ``length`` words inside one text."""
        last = np.repeat(self.first[1:], np.diff(self.first)) - length
        return np.flatnonzero(np.arange(len(self.hashes)) <= last)

    def run_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Those start words and the runs' hashes."""
        starts = self.run_starts(length)
        return starts, _run_hashes(self.hashes, starts, starts + length, _WORD_BASE)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of given word spans."""
        return _run_hashes(self.hashes, starts, ends, _WORD_BASE)


def words_of(texts: pa.Array, lower: bool = False, word_bytes: np.ndarray = _IS_WORD) -> Words:
    """Words of each text; a null text has none. ``lower`` treats A to Z as a to z.

    ``word_bytes`` says of each byte value whether it belongs to words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = word_bytes[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[offsets[offsets < len(data)]] = False
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after[offsets[offsets > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    codes = (_LOWER_CODES if lower else _BYTE_CODES)[data]
    return Words(data, starts, ends, np.searchsorted(starts, offsets), _run_hashes(codes, starts, ends, _BYTE_BASE))


def chunks(batches: Iterator[pa.RecordBatch], text: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of ``size`` bytes of text, half a megabyte; one longer text makes a slice alone."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = np.cumsum(np.asarray(pc.binary_length(batch.column(text)).fill_null(0), dtype=np.int64))
        begin = 0
        while begin < batch.num_rows:
            done = sizes[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(sizes, done + size, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end
