"""The corpus queries over small tables: digests and counts against plain Python."""

import hashlib
import random
import re
import zlib

import pytest

from tallyhouse.llm import queries
from tests.llm.texts import ODD, words

# All addresses and credentials here are made up for the tests.
SECRETS = {
    "assign": r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    "access": "AKIA[A-Z0-9]+",
    "hex": "[0-9a-f]+",
}
PARTS = ["token", "API_KEY", "secret", "=", ": ", '"', "'", " ", "AKIA", "ABCD1234EFGH", "0a1b2c3d", "f" * 24, "é", "\n", "me@x.example", "10.0.0.7", "+1 202 555 0100"]


def long_enough(kind, match):
    return len(match[2]) >= 8 if kind == "assign" else len(match[0]) >= {"access": 16, "hex": 32}[kind]


def digest(text, patterns, accepted):
    found = sorted(
        (match.start(), place, f"{kind}:{match.start()}:{match.end()}")
        for place, (kind, pattern) in enumerate(patterns.items()) for match in re.finditer(pattern, text or "") if accepted(kind, match)
    )
    return hashlib.sha256(",".join(span for *_, span in found).encode()).hexdigest()


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    draw, folder = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    texts = {key: text for key, text in ODD.items() if key} | {100 + i: "".join(draw.choices(PARTS, k=draw.randint(1, 25))) for i in range(400)}
    texts |= {600 + i: " ".join(words(i, 60)) for i in range(30)}
    spark.createDataFrame([(key, text, ["aa", None][key % 2]) for key, text in texts.items()], "doc_id long, text string, lang string").write.parquet(
        f"{folder}/documents.parquet")
    return folder, texts


def test_base_secrets_match_plain_patterns(spark, base):
    folder, texts = base
    found = {row.doc_id: row.base_sha256 for row in queries.secrets_in_documents(spark, folder).collect()}
    assert found == {key: digest(text, SECRETS, long_enough) for key, text in texts.items()}


def test_shards_carry_sizes_and_checksums(spark, base):
    folder, texts = base
    found = {row.doc_id: (row["size"], row.text_crc32) for row in queries.sharded_documents(spark, folder).collect()}
    encoded = {key: (text or "").encode() for key, text in texts.items()}
    assert all(found[key][0] == len(text) + 1 for key, text in encoded.items())
    assert all(found[key][1] == zlib.crc32(text) for key, text in encoded.items() if texts[key] is not None)


def test_held_out_documents_follow_a_checksum_of_the_id(spark, base):
    folder, texts = base
    found = {row.doc_id: (row.held_out, row.lang_pred) for row in queries.languages_of_documents(spark, folder).collect()}
    assert all(found[key][0] == (zlib.crc32(str(key).encode()) % 3 == 1) for key in texts)
    assert all(lang == ("aa" if re.search(r"[^\W\d_]", texts[key] or "") else "und") for key, (_, lang) in found.items())
