import re

import pytest

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import find_items, index_texts
from tallyhouse.llm.shared import stored
from tests.llm.texts import ODD, table, words


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items, window):
    """Covered words and item ids of every text, by comparing each item's phrases with each place."""
    phrases = {}
    for key, text in items:
        found = split(text)
        for i in range(max(1, len(found) - window + 1)) if found else ():
            phrases.setdefault(tuple(found[i:i + window]), set()).add(key)
    out, lengths = {}, {len(phrase) for phrase in phrases}
    for key, text in texts.items():
        found, hit, sources = split(text), set(), set()
        for i in range(len(found)):
            for length in lengths:
                if i + length <= len(found) and (at := tuple(found[i:i + length])) in phrases:
                    hit |= set(range(i, i + length))
                    sources |= phrases[at]
        out[key] = (len(found), sorted(hit), sorted(str(item) for item in sources if item is not None))
    return out


def found_in(spark, texts, items, window):
    index = stored(index_texts(table(spark, texts)), "phrase-index")
    items = spark.createDataFrame(items, "item_id long, text string")
    return {
        row.doc_id: (row.n_words, [word for span in row.spans for word in range(span.start, span.end)], row["items"])
        for row in find_items(index, items, window=window).collect()
    }


@pytest.mark.parametrize("block", [100_000, 7])
def test_items_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_PHRASES", block)
    passages = [words(seed, 25) for seed in range(6)]
    items = [(key, " ".join(passage)) for key, passage in enumerate(passages)]
    items += [(10, " ".join(passages[0][:14])), (11, "Only-four SHORT words"), (12, ""), (13, None), (0, " ".join(passages[5][:12])), (None, "a item without an id")]
    texts = dict(ODD)
    for key in range(20, 60):  # passages whole, cut, overlapping, or in other case and with other separators
        passage = passages[key % 6][key % 4 * 5:25 - key % 3 * 4]
        joined = ", ".join(passage).upper() if key % 2 else " ".join(passage)
        texts[key] = " ".join(words(key, key)) + "\n" + joined + ("" if key % 5 else " only four short words") + " " + " ".join(words(key + 1, 9) + passage[:11])
    texts[60] = texts[61] = "an (item) without an ID and a ITEM, without an id"
    found = found_in(spark, texts, items, 10)
    assert found == expected(texts, items, 10)


def test_no_documents_or_no_items(spark):
    assert found_in(spark, {}, [(1, "some words")], 10) == {}
    assert found_in(spark, {1: "some words"}, [], 10) == {1: (2, [], [])}
    assert found_in(spark, {1: "a a a a", 2: "b"}, [(7, "a a a")], 2) == {1: (4, [0, 1, 2, 3], ["7"]), 2: (1, [], [])}
