"""Languages of words in code-switched text by a linear-chain conditional random field.

A word's features are itself, as its place in a hashed lexicon, its prefixes and suffixes, and its
character n-grams; each has a learned weight for each language. Learned transitions say how readily
the language changes from one word to the next. Forward-backward gives each word's probabilities, and
a document's language is the one with the largest share of its words.

Texts of a batch are cut into blocks that lie side by side, so that one numpy step moves all of them on
by a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.wordhash import Words, chunks, mix, words_of

TABLE_BITS = 16
EPOCHS = 8
BATCH_TEXTS = 40
BLOCK_WORDS = 32
RATE = 0.5
#: Weight of the prior that keeps weights and transitions small.
PRIOR = 1e-4
AFFIXES = (1, 2, 3)
GRAMS = (2, 3)
UNKNOWN = "und"
_LATIN = np.zeros(256, dtype=bool)
_LATIN[[*range(65, 91), *range(97, 123), *range(0xC3, 0xF5)]] = True

Features = list[tuple[np.ndarray, np.ndarray]]


def word_features(words: Words) -> Features:
    """Hashed features in groups: how many each word has, and their slots from word to word.

    A word has itself, its affixes of one to three bytes, and its byte pairs and triples."""
    lengths = words.ends - words.starts
    codes = {1: words.data.astype(np.uint64)}
    for size in (2, 3):
        codes[size] = codes[size - 1][:-1] * np.uint64(257) + codes[1][size - 1:]

    def slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int32)

    groups = [(np.ones(len(lengths), dtype=np.int64), slots(words.hashes))]
    for size in AFFIXES:
        long = lengths >= size
        for place, at in enumerate((words.starts[long], words.ends[long] - size)):
            groups.append((long.astype(np.int64), slots(mix(codes[size][at] + np.uint64((8 * place + size) << 40)))))
    for size in GRAMS:
        counts = np.maximum(lengths - size + 1, 0)
        at = np.arange(counts.sum()) + np.repeat(words.starts - np.cumsum(counts) + counts, counts)
        groups.append((counts, slots(mix(codes[size][at] + np.uint64((size + 16) << 40)))))
    return groups


def distinct_words(words: Words) -> tuple[Words, np.ndarray]:
    """Each different word once, and for every word its place among them."""
    _, at, place = np.unique(words.hashes, return_index=True, return_inverse=True)
    return Words(words.data, words.starts[at], words.ends[at], np.array([0, len(at)]), words.hashes[at]), place


def likelihoods(scores: np.ndarray) -> np.ndarray:
    """Scores as factors, at most one for each word."""
    return np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores


def _share(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to a sum of one."""
    return rows / np.maximum(rows.sum(axis=-1, keepdims=True), 1e-300)


def forward_backward(local: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's language probabilities, and the expected number of each change of language.

    ``local`` has a row of factors, one for each language, for each word; text i has the words first[i]:first[i + 1].
    Texts are cut into blocks. What a block does to any vector is a matrix; with these the vectors at all
    block bounds are known after a step for each block of the longest text, and all blocks go on side by side."""
    n, moves = len(transitions), np.exp(transitions)
    counts = -(-np.diff(first) // BLOCK_WORDS)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = first[text] + place * BLOCK_WORDS
    ends = np.minimum(begins + BLOCK_WORDS, first[text + 1])
    last = place == counts[text] - 1
    passes = np.broadcast_to(np.eye(n), (len(text), n, n)).copy()
    inner = np.flatnonzero(~last)
    for step in range(BLOCK_WORDS if len(inner) else 0):
        moved = (passes[inner] * local[begins[inner] + step][:, None, :]).reshape(-1, n) @ moves
        passes[inner] = moved.reshape(-1, n, n) / moved.reshape(len(inner), -1).sum(axis=1)[:, None, None]

    ahead, behind = np.empty_like(local), np.empty_like(local)
    entry, leave = np.ones((len(text), n)), np.ones((len(text), n))
    by_place = np.split(np.argsort(place, kind="stable"), np.cumsum(np.bincount(place))[:-1]) if len(place) else []
    for blocks in by_place[1:]:
        entry[blocks] = _share((entry[blocks - 1][:, None, :] @ passes[blocks - 1])[:, 0])

    def backwards(blocks: np.ndarray) -> np.ndarray:
        """Fill ``behind``, the factors of each word and all later ones, from what follows the blocks."""
        after = leave[blocks].copy()
        for step in range(BLOCK_WORDS - 1, -1, -1):
            some = np.flatnonzero(begins[blocks] + step < ends[blocks])
            at = begins[blocks[some]] + step
            behind[at] = _share(local[at] * after[some])
            after[some] = behind[at] @ moves.T
        return behind[begins[blocks]]

    following = np.empty((len(text), n))
    following[last] = backwards(np.flatnonzero(last))
    for blocks in by_place[::-1]:
        blocks = blocks[~last[blocks]]
        leave[blocks] = following[blocks + 1] @ moves.T
        following[blocks] = _share((passes[blocks] @ following[blocks + 1][:, :, None])[:, :, 0])
    backwards(inner)
    for step in range(BLOCK_WORDS):
        some = np.flatnonzero(begins + step < ends)
        at = begins[some] + step
        ahead[at] = _share(entry[some] * local[at])
        entry[some] = ahead[at] @ moves

    chances = ahead.copy()
    pair = np.ones(len(local), dtype=bool)
    pair[first[1:][np.diff(first) > 0] - 1] = False
    pair = np.flatnonzero(pair)
    later = behind[pair + 1] @ moves.T
    chances[pair] *= later
    expected = moves * ((ahead[pair] / np.maximum((ahead[pair] * later).sum(axis=1, keepdims=True), 1e-300)).T @ behind[pair + 1])
    return _share(chances), expected


@dataclass(frozen=True)
class LanguageField:
    """Languages, a weight for each feature slot and language, and the transitions between languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: Features) -> np.ndarray:
        """The sum of each word's feature weights for each language."""
        total = np.zeros((len(features[0][0]), len(self.languages)))
        for counts, slots in features:
            sums = np.zeros((len(slots) + 1, len(self.languages)))
            np.cumsum(self.weights[slots], axis=0, out=sums[1:])
            ends = np.cumsum(counts)
            total += sums[ends] - sums[ends - counts]
        return total

    def word_chances(self, words: Words) -> np.ndarray:
        """Each word's probability for each language, given the whole text around it."""
        different, place = distinct_words(words)
        return forward_backward(likelihoods(self.scores(word_features(different)))[place], self.transitions, words.first)[0]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and its share of the text's words."""
        words = words_of(texts)
        latin = np.concatenate([[0], np.cumsum(_LATIN[words.data])])
        spoken = (latin[words.ends] > latin[words.starts]) + 1e-6
        sums = np.zeros((len(words.starts) + 1, len(self.languages)))
        np.cumsum(self.word_chances(words) * spoken[:, None], axis=0, out=sums[1:])
        shares = sums[words.first[1:]] - sums[words.first[:-1]]
        lettered = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False))
        best = shares.argmax(axis=1)
        score = shares[np.arange(len(best)), best] / np.maximum(shares.sum(axis=1), 1e-12)
        return (
            [self.languages[top] if known else UNKNOWN for top, known in zip(best.tolist(), lettered)],
            np.where(lettered, np.clip(score, 0.0, 1.0), 0.0),
        )


def train_field(texts: pa.Array, labels: list[str]) -> LanguageField:
    """Fit the field to texts whose words all have the text's language, by adaptive gradient steps.

    The texts are held in memory, so they must be a sample of known size."""
    languages = sorted(set(labels))
    n = len(languages)
    field = LanguageField(languages, np.zeros((1 << TABLE_BITS, n), dtype=np.float32), np.zeros((n, n)))
    if n < 2:
        return field
    number = np.array([languages.index(label) for label in labels])
    batches = []
    for begin in range(0, len(texts), BATCH_TEXTS):
        words = words_of(texts.slice(begin, BATCH_TEXTS))
        owner = np.repeat(number[begin:begin + BATCH_TEXTS], np.diff(words.first))
        if len(owner):
            different, place = distinct_words(words)
            batches.append((word_features(different), place, words.first, owner))
    steps = [np.full(field.weights.shape, 1e-8), np.full(field.transitions.shape, 1e-8)]
    for _ in range(EPOCHS):
        for features, place, first, truth in batches:
            chances, expected = forward_backward(likelihoods(field.scores(features))[place], field.transitions, first)
            error = np.eye(n)[truth] - chances
            error = np.stack([np.bincount(place, error[:, language]) for language in range(n)], axis=1)
            change = np.zeros(field.weights.shape)
            for counts, slots in features:
                for language in range(n):
                    change[:, language] += np.bincount(slots, np.repeat(error[:, language], counts), len(change))
            stays = np.bincount(truth, minlength=n) - np.bincount(truth[first[:-1][np.diff(first) > 0]], minlength=n)
            for weights, slope, step in (
                (field.weights, change / len(truth) - PRIOR * field.weights, steps[0]),
                (field.transitions, (np.diag(stays) - expected) / len(truth) - PRIOR * field.transitions, steps[1]),
            ):
                step += slope**2
                weights += RATE * slope / np.sqrt(step)
    return field


def _predict_batches(field: LanguageField):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            languages, scores = field.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(languages, pa.string()), pa.array(scores)], ["id", "lang_pred", "score"]
            )
    return run


def fit_language_field(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageField:
    """Train on a bounded table of texts and their languages; it is collected. Nulls are left out."""
    table = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(text_col, lang_col).toArrow()
    return train_field(table.column(0).combine_chunks(), table.column(1).to_pylist())


def identify_languages(docs: DataFrame, field: LanguageField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every document, ``lang_pred`` and ``score``, that language's share of the words.

    The whole text counts. A null text, or one without a letter, is ``und`` with score 0, as is every
    text if nothing was learned. Other columns are ignored."""
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if not field.languages:
        return texts.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return texts.mapInArrow(_predict_batches(field), f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
