import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import collocations as module
from tallyhouse.llm.collocations import collocations
from tests.llm.texts import words

SCHEMA = "text string, lang string, phrase string, rank int, uses string, words int, n int"


def expected(rows, least, longest, top, covered=80):
    counts = {}
    for text, lang in rows:
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            count.update(tuple(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1))
    out = []
    for lang, count in counts.items():
        n = sum(uses for phrase, uses in count.items() if len(phrase) == 1)
        kept = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        inside = {}
        for phrase, a in kept.items():
            for i in range(len(phrase)):
                for j in range(i + 2, len(phrase) + 1):
                    if j - i < len(phrase):
                        inside[phrase[i:j]] = max(inside.get(phrase[i:j], 0), a)
        ranked = []
        for phrase, a in kept.items():
            if 100 * inside.get(phrase, 0) < covered * a:
                score, cut = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def texts():
    """Made-up texts from few words, so that phrases recur; some passages are copied often."""
    few, passage, rows = words(1, 12), words(2, 80), []
    for key in range(120):
        drawn = [few[(key * key + 7 * i * i + i) % 12] for i in range(60)]
        drawn[::9] = ["New \t York", "a,", "end.\n", "é!", "so;so", "X"][key % 6:key % 6 + 1] * len(drawn[::9])
        rows.append((" ".join(drawn), ["aa", "bb", None, "und"][key % 4]))
    rows += [(" ".join(words(9 + key, 5) + passage), "aa") for key in range(70)] + [("A a " * 3000, "aa"), (None, "aa"), ("", None), (" ,.\n", "cc")]
    return rows


@pytest.mark.parametrize("counted, table_bits", [(1 << 20, 27), (500, 16)])
def test_collocations_match_brute_force(spark, monkeypatch, counted, table_bits):
    monkeypatch.setattr(module, "COUNTED", counted)
    monkeypatch.setattr(module, "TABLE_BITS", table_bits)
    rows = texts()
    docs = spark.createDataFrame([(*row, "x", 1, "y", 2, 3) for row in rows], SCHEMA).repartition(3)
    found = collocations(docs, least=10, top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, 10, 4, 40)
    assert sorted(map(tuple, collocations(docs, least=5, longest=2).collect())) == expected(rows, 5, 2, 2000)


def test_a_phrase_is_spelled_once_however_many_tasks_hold_it(spark):
    few = words(1, 12)
    texts = [(" ".join(few[(key + i * i) % 12] for i in range(30)), "aa", 30, 1, key % 16, 7) for key in range(960)]
    chunks = spark.createDataFrame(texts, "text string, lang string, own int, uses long, part long, language long")
    dictionary = chunks.withColumn("part", F.xxhash64("part")).repartition(16, "part")
    counted = dictionary.mapInArrow(module._count_batches(range(1, 5), None), "key long, uses long, part long")
    frequent = counted.groupBy("key").agg(F.min("part").alias("part"))
    spelled = module.spelled_phrases(dictionary, frequent, 4)
    assert spelled.select("key").distinct().count() == frequent.count() <= spelled.count() < 1.1 * frequent.count()


def test_no_frequent_phrases(spark):
    docs = spark.createDataFrame([("one two three", "aa", "x", 1, "y", 2, 3), (None, None, None, None, None, None, None)], SCHEMA)
    assert collocations(docs).count() == 0 and collocations(docs.limit(0)).count() == 0
