import collections
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.byte_bpe import PATTERN, decode_ids, encode_texts, read_ranks
from tallyhouse.llm.packing import WordEncoder, best_configuration, encode_texts as ids_of_texts, pack, plan_ranges, token_pieces
from tallyhouse.llm.sharding import assign_shards, shard_documents
from tests.llm.texts import ODD, table, words

FOLDER = Path(os.environ["TOKENIZER_DIR"])
TEXTS = {**ODD, 8: "It's  a test,\n\n they'll say: 12345 <|endoftext|>!!! ÀÉ́ Σίσυφος ", 9: " ".join(words(3, 900))}


def test_byte_bpe_equals_tiktoken_and_decodes_to_the_text(spark):
    ranks = (FOLDER / "byte_bpe_multi_50k.tiktoken").read_bytes()
    library = tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks={token: rank for rank, token in enumerate(read_ranks(ranks))}, special_tokens={}
    )
    found = {row.doc_id: row for row in decode_ids(encode_texts(table(spark, TEXTS), ranks), ranks).collect()}
    assert {key: row.ids for key, row in found.items()} == {key: library.encode_ordinary(text or "") for key, text in TEXTS.items()}
    assert all(bytes(row.decoded) == (TEXTS[key] or "").encode() for key, row in found.items())


def test_pieces_hold_the_tokenizer_s_ids(spark):
    file = (FOLDER / "word_bpe_49k.json").read_text(encoding="utf-8")
    library = Tokenizer.from_str(file)
    library.encode_special_tokens = True
    found = collections.defaultdict(list)
    for row in token_pieces(table(spark, TEXTS), file, end=1, capacity=512).orderBy("doc_id", "piece").collect():
        assert row.start == 512 * row.piece and row.length == len(row.ids) // 4 <= 512
        found[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert found == {key: [*library.encode(text or "", add_special_tokens=False).ids, 1] for key, text in TEXTS.items()}


def test_a_word_is_encoded_once_whatever_mark_follows():
    texts = ["Stone, stone. STONE!!! (stone)", "stone's stone.'s stone=\u0338 3.5 stone...&", "", "it's.\tÉté; été"]
    encoder = WordEncoder((FOLDER / "word_bpe_49k.json").read_text(encoding="utf-8"))
    ids, totals = ids_of_texts(pa.array(texts), encoder, end=1)
    expected = [[*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts]
    assert totals.tolist() == list(map(len, expected)) and ids.tolist() == sum(expected, [])
    assert {"stone", "Stone", "STONE", "été"} <= set(encoder.known) and not {"stone.", "Stone,", "STONE!!!"} & set(encoder.known)


def test_packing_places_every_piece_once_without_gaps(spark):
    draw = np.random.default_rng(4)
    lengths = np.concatenate([draw.integers(1, 61, 3000), np.full(1500, 34), np.full(40, 100)]).tolist()
    pieces = spark.createDataFrame([(i, length) for i, length in enumerate(lengths)], "id long, length long")
    ends = collections.defaultdict(int)
    rows = pack(pieces, 100).orderBy("sequence_id", "offset").collect()
    for row in rows:
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 100 and sorted(row.length for row in rows) == sorted(lengths)
    assert len(ends) <= 1.02 * sum(lengths) / 100
    assert pack(pieces.limit(0), 100).count() == 0


def test_configurations_are_the_most_valuable():
    taken = best_configuration(np.array([3, 5, 7]), np.array([3.0, 5.5, 7.2]), 16)
    assert taken.tolist() == [2, 2, 0]
    assert len(plan_ranges({}, 10)) == 0


@pytest.mark.parametrize("shards", [1, 2, 16])
def test_one_more_shard_takes_rows_only_into_itself(spark, shards):
    rows = assign_shards(spark.range(4000).withColumnRenamed("id", "key"), "key", shards).collect()
    again = {row.key: row.shard for row in assign_shards(spark.range(0, 8000, 2).withColumnRenamed("id", "key"), "key", shards + 1).collect()}
    assert all(row.grown_shard in (row.shard, shards) for row in rows)
    assert all(row.grown_shard == again[row.key] for row in rows if row.key in again)
    slots = collections.defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert len(slots) == shards and all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) < 1.3 * 4000 / shards


def test_shards_of_odd_and_repeated_rows(spark):
    rows = table(spark, ODD)
    found = shard_documents(rows.union(rows), 4).collect()
    assert len(found) == 2 * len(ODD) and len({(row.shard, row.slot) for row in found}) == len(found)
    assert {row["size"] for row in found if row.doc_id in (1, 2)} == {1}
    assert shard_documents(rows.limit(0), 4).where(F.col("slot") >= 0).count() == 0
