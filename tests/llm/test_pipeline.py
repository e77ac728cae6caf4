import random

import corpus_pipeline
from tests.llm.texts import ODD, words


def test_stages_on_made_up_documents(spark, tmp_path):
    # The credential and the noise are made up for the test.
    shared = " ".join(words(77, 50))
    texts = {i: " ".join(words(i, 80)) for i in range(100, 300)}
    texts |= {i: " ### ".join(words(i, 80)) for i in range(300, 360)}
    texts |= {400: texts[100], 401: texts[101] + " more", 402: texts[110] + "x " + shared, 403: " ".join(words(9, 40)) + " " + shared}
    texts[404] = " ".join(words(10, 60)) + " token = 0123456789abcdef0123456789abcdef"
    texts[405] = " ".join([texts[120], *words(11, 15)])  # 76 of 91 shingles in common
    rows = [(key, text, "en", "src", len(text or ""), "a", [1], "b") for key, text in {**ODD, **texts}.items()]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_words string, secrets array<int>, component string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(key, int(not 300 <= key < 360), 0) for key in texts if key < 400], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    kept, seen = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        before, kept = kept, stage(spark, kept, str(tmp_path))
        kept.write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        if name != "packing":
            assert kept.columns == before.columns
            seen[name] = {row.doc_id: row.text for row in kept.collect()}
    assert set(seen["quality rules"]) == {key for key in texts if not 300 <= key < 360}
    assert set(seen["quality rules"]) - set(seen["near duplicates"]) == {400, 401, 405}
    passages = seen["repeated passages"]
    assert all(shared not in text for text in passages.values()) and all(passages[key] == texts[key] for key in (120, 150))
    assert seen["secrets"][404].endswith("[SECRET]") and seen["secrets"][150] == texts[150]
    assert {row.doc_id for row in kept.collect()} == set(seen["secrets"])
