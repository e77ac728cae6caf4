import itertools
import random

import numpy as np
import pytest

from tallyhouse.llm.components import components
from tallyhouse.llm.differences import open_pairs
from tallyhouse.llm.near_dedup import near_duplicates, similarity_sketches
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tests.llm.texts import ODD, table, words


def shingles(text):
    found = (text or "").lower().split()
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def expected_components(texts, percent=85):
    sets = {key: shingles(text) for key, text in texts.items()}
    label = {key: key for key in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {key: low if value == high else value for key, value in label.items()}
    return label


def edited(base, changes, seed):
    out = list(base)
    for place, word in zip(range(7, len(out), max(len(out) // max(changes, 1), 1)), words(seed, changes)):
        out[place] = word
    return " ".join(out)


def components_by_matrix(texts):
    """The same for many texts of numbers 0 to n - 1, by a matrix of all common shingles."""
    number = {}
    rows = [[number.setdefault(shingle, len(number)) for shingle in shingles(texts[key])] for key in range(len(texts))]
    sets = np.zeros((len(texts), len(number)), dtype=np.float32)
    for key, row in enumerate(rows):
        sets[key, row] = 1
    shared, sizes = sets @ sets.T, sets.sum(axis=1)
    linked = 100 * shared >= 85 * (sizes[:, None] + sizes - shared)
    label, before = np.arange(len(texts)), None
    while not np.array_equal(label, before):
        before, label = label, np.where(linked, label, len(texts)).min(axis=1)
    return dict(enumerate(label.tolist()))


def test_near_duplicates_match_all_pairs(spark):
    base, texts = words(1, 300), {}
    for key in range(60):  # a large group around one text: some linked with it, some only with each other
        texts[key] = edited(base, key % 14, 100 + key // 3)
    for key in range(60, 80):
        texts[key] = " ".join(words(key // 2, 50)).upper() if key % 2 else " ".join(words(key // 2, 50))
    found = near_duplicates(table(spark, texts)).collect()
    assert {row.doc_id: row.component_id for row in found} == expected_components(texts)
    assert all(row.n_shingles == len(shingles(texts[row.doc_id])) and row.kept == (row.doc_id == row.component_id) for row in found)


def test_near_duplicates_of_a_template_with_few_variants(spark):
    # Each of fourteen paragraphs comes in two popular variants, so no text has a passage of its own.
    paragraphs = [[words(500 + 2 * place + variant, 8) for variant in range(2)] for place in range(35)]
    chosen = random.Random(4).sample(list(itertools.product(range(2), repeat=14)), 1500)
    texts = {
        key: " ".join(word for of, variant in zip(paragraphs, variants + (0,) * 21) for word in of[variant])
        for key, variants in enumerate(chosen)
    }
    found = {row.doc_id: row.component_id for row in near_duplicates(table(spark, texts)).collect()}
    assert found == components_by_matrix(texts)


@pytest.mark.parametrize("changes", [4, 7])
def test_copies_with_random_edits(spark, changes):
    # At four edits a copy some are linked and some just not; at seven none are, though all share most buckets.
    base, texts = words(3, 350), {}
    for key in range(400):
        draw, copy = random.Random(key), list(base)
        for place in draw.sample(range(350), changes):
            copy[place] = draw.choice(["", copy[place] + " more", words(1000 * key + place, 1)[0]])
        texts[key] = " ".join(copy)
    found = {row.doc_id: row.component_id for row in near_duplicates(table(spark, texts)).collect()}
    assert found == components_by_matrix(texts)


def test_unlinked_copies_are_hardly_compared(spark):
    draw = np.random.default_rng(2)
    common = draw.integers(0, 2**62, 300)
    sets = [(key, np.append(draw.choice(common, 260, replace=False), draw.integers(0, 2**62, 40)).tobytes()) for key in range(1000)]
    members = spark.createDataFrame([(1, key, key) for key, _ in sets], "group long, id long, component long")
    sure, possible = open_pairs(members, spark.createDataFrame([(key, bytearray(one)) for key, one in sets], "id long, shingles binary"), 85)
    assert sure.count() == 0 and possible.count() < 1000


def test_near_duplicates_of_odd_rows(spark):
    rows = table(spark, ODD)
    found = {row.doc_id: row for row in near_duplicates(rows.union(rows)).collect()}
    assert [found[key].n_shingles for key in (1, 2, 3, 4, 5, 6, 7)] == [0, 0, 0, 1, 1, 1, 1]
    assert all(row.component_id == key and row.kept for key, row in found.items())
    assert near_duplicates(rows.limit(0)).count() == 0


def test_sketches_fill_every_coordinate_and_estimate_similarity():
    draw = np.random.default_rng(5)
    common, a, b = (draw.integers(0, 2**63, n, dtype=np.uint64) for n in (800, 100, 100))
    sets = [np.concatenate([common, a]), np.concatenate([common, b]), common[:1], common[:0]]
    first = np.cumsum([0, *map(len, sets)])
    sketches = similarity_sketches(np.concatenate(sets), first, 256)
    assert (sketches[:3] != 2**64 - 1).all() and (sketches[3] == 2**64 - 1).all()
    assert (sketches[0] == sketches[1]).mean() == pytest.approx(0.8, abs=0.1)


def test_components_of_a_chain_a_star_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 40)] + [(2, 1), (1, 2), (3, 3)]
    found = {row.id: row.component for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 40)}, 1: 1, 2: 1}


def without_repeats(texts, window):
    found = {key: (text or "").split() for key, text in texts.items()}
    seen = {}
    for key, of in found.items():
        for i in range(len(of) - window + 1):
            seen.setdefault(tuple(of[i:i + window]), []).append((key, i))
    gone = {(key, i + k) for places in seen.values() if len(places) > 1 for key, i in places for k in range(window)}
    return {key: " ".join(word for i, word in enumerate(of) if (key, i) not in gone) for key, of in found.items()}


@pytest.mark.parametrize("window", [35, 12, 74, 150])
def test_repeated_passages_match_brute_force(spark, window):
    passage, texts = words(9, max(60, 2 * window)), {}
    for key in range(25):  # the passage whole, cut short on either side, twice in one text, or not at all
        cut = passage[key % 7 * 4: len(passage) - key % 5 * 3]
        texts[key] = "\n".join(" ".join(part) for part in (words(key, 20 + key), cut if key % 6 else [], words(50 + key, 40), cut if key % 9 == 1 else []))
    texts[30] = "again and " * 60
    texts[31] = texts[4]
    found = remove_repeated_passages(table(spark, texts), window=window, carry=("length",)).collect()
    expected = without_repeats(texts, window)
    assert {row.doc_id: row.kept_text for row in found} == expected
    assert all(row.n_removed == row.n_words - len(expected[row.doc_id].split()) and row.length == 1 for row in found)


def test_repeated_passages_of_odd_rows(spark):
    rows = table(spark, ODD)
    found = {row.doc_id: row for row in remove_repeated_passages(rows).collect()}
    assert (found[1].n_words, found[1].kept_text, found[None].kept_text) == (0, "", "no id here")
    assert found[6].n_removed == 30_000 and found[5].kept_text == ODD[5]
    assert remove_repeated_passages(rows.limit(0)).count() == 0


def test_passages_of_repeated_rows(spark):
    text = " ".join(words(5, 500))
    rows = spark.createDataFrame([(1, text)] * 300 + [(2, " ".join(words(6, 40)))], "doc_id long, text string")
    found = remove_repeated_passages(rows).collect()
    assert sorted((row.doc_id, row.n_removed) for row in found) == [(1, 500)] * 300 + [(2, 0)]
