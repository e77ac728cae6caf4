import collections

import numpy as np
import pytest
import pyarrow as pa
from pyspark.sql import functions as F

from tallyhouse.llm import language_id
from tallyhouse.llm.language_id import fit_language_field, forward_backward, identify_languages, likelihoods
from tallyhouse.llm.nearest import nearest_neighbours
from tallyhouse.llm.quality_rules import judge, learn_rules, with_statistics
from tallyhouse.llm.wordhash import words_of
from tests.llm.texts import ODD, table, words

SYLLABLES = {"one": ["tha", "ing", "wer", "ost"], "two": ["ßen", "ich", "ung", "ver"], "three": ["eau", "que", "oix", "ré"]}


def spoken(language, seed, count=40):
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(SYLLABLES[language], draw.integers(1, 4))) for _ in range(count))


def test_languages_of_held_out_and_mixed_texts(spark):
    rows = [(i, spoken(language, i), language) for i, language in enumerate(list(SYLLABLES) * 40)]
    field = fit_language_field(spark.createDataFrame([*rows, (-1, None, "one"), (-2, "x", None)], "doc_id long, text string, lang string"))
    held_out = {1000 + i: spoken(language, 1000 + i) for i, language in enumerate(list(SYLLABLES) * 10)}
    found = {row.doc_id: row for row in identify_languages(table(spark, {**held_out, **ODD}), field).collect()}
    assert all(found[1000 + i].lang_pred == language for i, language in enumerate(list(SYLLABLES) * 10))
    assert all((found[key].lang_pred, found[key].score) == ("und", 0.0) for key in (1, 2, 3))
    assert all(0 <= row.score <= 1 for row in found.values())
    mixed = words_of(pa.array([spoken("one", 1, 10) + " " + spoken("three", 2, 10)]))
    languages = [field.languages[i] for i in field.word_chances(mixed).argmax(axis=1)]
    assert languages == ["one"] * 10 + ["three"] * 10


@pytest.mark.parametrize("block", [1, 2, 32])
def test_forward_backward_equals_the_sum_over_all_paths(monkeypatch, block):
    draw = np.random.default_rng(3)
    monkeypatch.setattr(language_id, "BLOCK_WORDS", block)
    scores, moves, first = draw.normal(size=(7, 2)), draw.normal(size=(2, 2)), np.array([0, 4, 4, 7])
    chances, changes = np.zeros((7, 2)), np.zeros((2, 2))
    for begin, end in ((0, 4), (4, 7)):
        paths = np.stack(np.meshgrid(*[[0, 1]] * (end - begin), indexing="ij"), -1).reshape(-1, end - begin)
        weight = np.exp([sum(scores[begin + i, y] for i, y in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:])) for p in paths])
        for path, share in zip(paths, weight / weight.sum()):
            for i, label in enumerate(path):
                chances[begin + i, label] += share
            for a, b in zip(path, path[1:]):
                changes[a, b] += share
    found = forward_backward(likelihoods(scores), moves, first)
    assert np.allclose(found[0], chances) and np.allclose(found[1], changes)


def test_an_unlabelled_field_knows_no_language(spark):
    field = fit_language_field(spark.createDataFrame([], "text string, lang string"))
    assert {row.lang_pred for row in identify_languages(table(spark, ODD), field).collect()} == {"und"}


def counted(text):
    found = (text or "").split()
    windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
    often = collections.Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if line.split()]
    return len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_statistics_match_counting(spark):
    texts = {key: text for key, text in ODD.items() if key} | {
        8: " ".join(words(1, 20) + words(1, 12) + words(2, 5) + words(1, 9)), 9: "a b\n\na b\n \na b #1\nc|", 10: "same " * 9,
    }
    rows = with_statistics(table(spark, texts)).select("doc_id", "stats.*").collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {row.doc_id: tuple(row[name] for name in names) for row in rows} == {key: counted(text) for key, text in texts.items()}


def test_rules_learn_to_reject_noise_and_keep_the_rest(spark):
    good = {i: " ".join(words(i, 60)) + "." for i in range(150)}
    noisy = {1000 + i: " ### ".join(words(i, 50)) for i in range(60)}
    labelled = table(spark, {**good, **noisy}).withColumn("bad", F.col("doc_id") >= 1000)
    rules = learn_rules(with_statistics(labelled), "bad")
    fresh = {2000: " ".join(words(900, 60)), 2001: " ### ".join(words(901, 60)), 2002: "too short", 2003: " ".join(words(5, 20) * 3)}
    found = {row.doc_id: (row.base_failed, row.kept) for row in judge(table(spark, {**fresh, **ODD}), rules).collect()}
    assert [found[key] for key in fresh] == [(False, True), (False, False), (True, False), (True, False)]
    assert found[1] == (True, False) and len(found) == len(fresh) + len(ODD)
    assert learn_rules(with_statistics(labelled.where("not bad")), "bad") == []


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(6).normal(size=(900, 16)).astype(np.float32).astype(float)
    vectors[700:760] = vectors[10]  # ties, broken by the smaller id
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0]), (None, [1.0] * 16), (5, vectors[5].tolist())]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)] + odd
    table_of = spark.createDataFrame(rows, "key long, place array<double>")
    found = collections.defaultdict(list)
    for row in nearest_neighbours(table_of, "key % 10 = 0", 5, "key", "place").orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.key)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact = {}
    for query in range(0, 900, 10):
        cosine = (unit @ unit[query]).round(12)
        exact[query] = [i for i in np.lexsort((np.arange(900), -cosine)).tolist() if i != query][:5]
    assert set(found) == set(exact) and found[10] == exact[10] == [700, 701, 702, 703, 704]
    assert np.mean([len(set(found[query]) & set(exact[query])) / 5 for query in exact]) >= 0.9
    assert nearest_neighbours(table_of.limit(0), "key % 10 = 0", 5, "key", "place").count() == 0
    few = nearest_neighbours(table_of.where("key < 3"), "key = 0", 5, "key", "place").collect()
    assert [row["rank"] for row in few] == [1, 2]


def test_neighbours_of_a_vector_that_most_rows_share(spark):
    vectors = np.random.default_rng(8).normal(size=(6000, 16))
    vectors[np.arange(6000) % 3 > 0] = vectors[1]
    rows = spark.createDataFrame([(i, vectors[i].tolist()) for i in np.random.default_rng(9).permutation(6000).tolist()], "key long, place array<double>")
    found = collections.defaultdict(list)
    for row in nearest_neighbours(rows, "key % 600 = 1 or key = 4", 5, "key", "place").orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.key)
    assert found == {query: [i for i in (1, 2, 4, 5, 7, 8) if i != query][:5] for query in (4, *range(1, 6000, 600))}
