"""The operators applied to the tables of a folder: whole tables, production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.byte_bpe import decode_ids, encode_texts
from tallyhouse.llm.collocations import collocations
from tallyhouse.llm.decontamination import find_items, index_texts
from tallyhouse.llm.language_id import fit_language_field, identify_languages
from tallyhouse.llm.near_dedup import near_duplicates
from tallyhouse.llm.nearest import nearest_neighbours
from tallyhouse.llm.packing import pack, token_pieces
from tallyhouse.llm.personal_data import find_personal_data
from tallyhouse.llm.quality_rules import judge, learn_rules, with_statistics
from tallyhouse.llm.secret_scan import find_secrets, labelled_samples, train_models
from tallyhouse.llm.shared import bounded_sample, stored
from tallyhouse.llm.sharding import shard_documents
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.whitening import whiten


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def _tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def _span_digest(spans: str, base: dict[str, str]) -> list[Column]:
    """Counts of the base kinds (kind: column name), a digest of their spans, and all spans as text."""
    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return [
        *(F.size(of(kind)).cast("long").alias(name) for kind, name in base.items()),
        F.sha2(_listed(of(*base)), 256).alias("base_sha256"), _listed(F.col(spans)).alias("spans"),
    ]


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its near-duplicate component, and whether it is the one to keep."""
    return near_duplicates(_documents(spark, base))


def documents_without_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its words outside repeated passages, as counts and a digest."""
    cleaned = remove_repeated_passages(_documents(spark, base))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def documents_through_byte_bpe(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as a count and digests of both."""
    ranks = _tokenizer_file("byte_bpe_multi_50k.tiktoken").read_bytes()
    decoded = decode_ids(encode_texts(_documents(spark, base), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its shard among 16, its place there, and its shard among 17."""
    return shard_documents(_documents(spark, base), 16)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of at most 4096 tokens."""
    return packed(_documents(spark, base))


def packed(docs: DataFrame) -> DataFrame:
    """Documents as token pieces with a checksum of their ids, packed into sequences of 4096 tokens."""
    tokenizer = _tokenizer_file("word_bpe_49k.json").read_text(encoding="utf-8")
    pieces = token_pieces(docs, tokenizer, end=1, capacity=4096)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=4096)


def personal_data_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the number of personal-data spans of each kind and where they lie."""
    kinds = {kind: f"n_{kind}" for kind in ("email", "ip", "card", "phone")}
    return find_personal_data(_documents(spark, base)).select("doc_id", *_span_digest("spans", kinds))


def secrets_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the number of secrets of each kind and where they lie."""
    kinds = {kind: f"n_{kind}" for kind in ("assign", "access", "hex")}
    return secrets_found(_documents(spark, base)).select("doc_id", *_span_digest("secrets", kinds))


def secrets_found(docs: DataFrame, sample_documents: int = 2000) -> DataFrame:
    """Documents with their secrets, by models trained on at most ``sample_documents`` of them."""
    sample = bounded_sample(docs, F.col("doc_id"), sample_documents)
    return find_secrets(docs, train_models(labelled_samples(sample)))


def documents_by_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document's statistics and whether the base rules and the learned list keep it."""
    return judged_by_labels(_documents(spark, base), spark.read.parquet(f"{base}/labels.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def judged_by_labels(docs: DataFrame, labels: DataFrame, sample_labels: int = 10_000) -> DataFrame:
    """Documents judged by rules learned from at most ``sample_labels`` of the labelled ones."""
    sample = bounded_sample(labels.select("doc_id", (F.col("quality") == 0).alias("bad")), F.col("doc_id"), sample_labels)
    labelled = with_statistics(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    return judge(docs, learn_rules(labelled, "bad"))


def languages_of_documents(spark: SparkSession, base: str, sample_documents: int = 1000) -> DataFrame:
    """Every document's language, by a field trained on at most ``sample_documents`` documents of
    which none is held out. A third of all documents, by a checksum of the id, is held out."""
    docs = _documents(spark, base)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    sample = bounded_sample(docs.where(~held_out & F.col("lang").isNotNull()), F.col("doc_id"), sample_documents)
    predicted = identify_languages(docs, fit_language_field(sample))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all."""
    embeddings = spark.read.parquet(f"{base}/embeddings.parquet")
    return nearest_neighbours(embeddings, "vec_id % 50 = 0", 5, "vec_id", "embedding")


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding in the sixteen directions of most variance, each scaled to variance one."""
    return whiten(spark.read.parquet(f"{base}/embeddings.parquet"), "vec_id", "embedding", components=16)


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the number of its words that lie in benchmark passages, and a digest of the items."""
    index = stored(index_texts(_documents(spark, base)), "phrase-index")
    found = find_items(index, spark.read.parquet(f"{base}/benchmark.parquet"), window=10)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda sum_, span: sum_ + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def collocations_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 firmest phrases of each language over all documents."""
    return collocations(_documents(spark, base), least=30, longest=4, top=2000)
