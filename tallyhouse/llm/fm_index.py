"""An FM-index of word sequences in numpy: counts and locates many phrases at once.

The texts' words become symbols, each text followed by an end mark. The suffixes are sorted by doubling,
and the symbol before each suffix goes into a wavelet tree that is laid out by levels, lowest bit first.
Following a symbol's bits through the levels turns a position among the suffixes into its position after
that symbol was put in front, which is the step of a backward search. Suffix positions are kept for every
eighth word of a text; an occurrence is located by stepping back to the next kept one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Distance of the words of a text whose suffix positions are kept.
KEPT = 8
_LOWER = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


def _order(major: np.ndarray, minor: np.ndarray, limit: int) -> np.ndarray:
    """Stable order by two columns of numbers below ``limit``."""
    bits, places = int(limit).bit_length(), len(major).bit_length()
    if 2 * bits + places > 64:
        return np.lexsort((minor, major))
    packed = (major.astype(np.uint64) << np.uint64(bits + places)) | (minor.astype(np.uint64) << np.uint64(places))
    packed |= np.arange(len(major), dtype=np.uint64)
    packed.sort()
    return (packed & np.uint64((1 << places) - 1)).astype(np.int64)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. Symbol 0 ends a text; equal texts are ordered by position."""
    n = len(symbols)
    ends = np.flatnonzero(symbols == 0)
    left = ends[np.searchsorted(ends, np.arange(n))] - np.arange(n)  # words before the end mark
    after = np.zeros(n, dtype=symbols.dtype)
    after[:-1] = np.where(symbols[:-1] == 0, 0, symbols[1:])
    order = _order(symbols, after, max(n, int(symbols.max(initial=0)) + 1))
    major, minor, slots, known = symbols[order], after[order], np.arange(n), 2
    rank = np.empty(n, dtype=np.int64)
    while True:
        new = np.ones(len(slots), dtype=bool)
        new[1:] = (major[1:] != major[:-1]) | (minor[1:] != minor[:-1])
        at = order[slots]
        new |= left[at] < known  # its end mark was compared, so position decides
        rank[at] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        open_ = ~new
        open_[:-1] |= ~new[1:]
        slots = slots[open_]
        if not len(slots):
            return order
        at = order[slots]
        major, minor = rank[at], rank[at + known]
        turned = _order(major, minor, n)
        order[slots], major, minor = at[turned], major[turned], minor[turned]
        known *= 2


class _Bits:
    """A row of bits with the number of ones before any position."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @staticmethod
    def packed(bits: np.ndarray) -> np.ndarray:
        """Bits in 64-bit words, with room for a position behind the last."""
        out = np.zeros(len(bits) // 64 + 1, dtype=np.uint64)
        out.view(np.uint8)[:-(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        return out

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        return self.before[word] + np.bitwise_count(self.words[word] & _LOWER[at & 63])

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


@dataclass
class PhraseIndex:
    """The arrays of an index: sorted word hashes, the levels' bits, marks of kept suffixes, their positions.

    Positions count words and end marks of all texts in a row."""

    length: int
    vocabulary: np.ndarray
    levels: np.ndarray
    marks: np.ndarray
    kept: np.ndarray

    @classmethod
    def build(cls, hashes: np.ndarray, first: np.ndarray) -> PhraseIndex:
        """Index texts with the word hashes ``hashes[first[i]:first[i + 1]]``."""
        vocabulary, found = np.unique(hashes, return_inverse=True)
        symbols = np.insert(found.astype(np.int64) + 1, first[1:], 0)
        begins = first[:-1] + np.arange(len(first) - 1)
        order = suffix_order(symbols)
        row, levels = symbols[order - 1], []
        for level in range(len(vocabulary).bit_length()):
            bit = (row >> level) & 1 == 1
            levels.append(_Bits.packed(bit))
            row = np.concatenate([row[~bit], row[bit]])
        inside = np.arange(len(symbols)) - np.repeat(begins, np.diff(first) + 1)
        marks = inside[order] % KEPT == 0
        return cls(len(symbols), vocabulary, np.array(levels, np.uint64).reshape(len(levels), len(symbols) // 64 + 1), _Bits.packed(marks), order[marks])

    def __post_init__(self):
        self._levels = [_Bits(words) for words in self.levels]
        self._zeros = [self.length - int(level.before[-1]) for level in self._levels]
        self._marks = _Bits(self.marks)

    def _put_before(self, symbols: np.ndarray | None, at: np.ndarray) -> np.ndarray:
        """Positions after a symbol, or without ``symbols`` the suffix's own one, is put in front."""
        for number, (level, zeros) in enumerate(zip(self._levels, self._zeros)):
            ones = level.ones(at)
            bit = level[at] if symbols is None else (symbols >> number) & 1 == 1
            at = np.where(bit, zeros + ones, at - ones)
        return at

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and position of every occurrence. Phrases are rows of word hashes, filled up at the end."""
        places = np.minimum(np.searchsorted(self.vocabulary, phrases), max(len(self.vocabulary) - 1, 0))
        if not len(self.vocabulary):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        known = (self.vocabulary[places] == phrases) | (np.arange(phrases.shape[1]) >= lengths[:, None])
        which = np.flatnonzero(known.all(axis=1) & (lengths > 0))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), self.length)
        found = []
        for step in range(phrases.shape[1]):
            symbols = places[which, lengths[which] - 1 - step] + 1
            low, high = self._put_before(symbols, low), self._put_before(symbols, high)
            some = low < high
            whole = some & (lengths[which] == step + 1)
            found.append((which[whole], low[whole], high[whole]))
            some &= ~whole
            which, low, high = which[some], low[some], high[some]
        which, low, high = (np.concatenate(part) for part in zip(*found))
        phrase = np.repeat(which, high - low)
        at = np.arange(len(phrase)) + np.repeat(low - np.cumsum(high - low) + high - low, high - low)
        return phrase, self._positions(at)

    def _positions(self, at: np.ndarray) -> np.ndarray:
        out, open_ = np.zeros(len(at), np.int64), np.arange(len(at))
        for back in range(KEPT):
            kept = self._marks[at]
            out[open_[kept]] = self.kept[self._marks.ones(at[kept])] + back
            open_, at = open_[~kept], self._put_before(None, at[~kept])
        return out
