"""A corpus prepared for training in five stages, from raw documents to packed token sequences.

Each stage takes the session, the documents that the stage before it left, and the folder of the
tables. All but the last return documents with the columns that they had.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.near_dedup import near_duplicates
from tallyhouse.llm.queries import judged_by_labels, packed, secrets_found
from tallyhouse.llm.secret_scan import redacted
from tallyhouse.llm.shared import stored
from tallyhouse.llm.substring_dedup import remove_repeated_passages


def _carried(docs: DataFrame) -> DataFrame:
    """Ids and texts with the whole row in one column, so that no other column can clash with a result."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row"))


def _with_text(rows: DataFrame, text: Column, docs: DataFrame) -> DataFrame:
    """The carried documents with another text and its length."""
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return rows.select(*(changed.get(name, F.col("_row")[name]).alias(name) for name in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the base rules and the learned quality rules keep."""
    judged = judged_by_labels(_carried(docs), spark.read.parquet(f"{base}/labels.parquet"))
    return judged.where("kept").select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates; repeated rows count as one document.

    Copies that stayed here would lose their common passages, all of them, in the next stage."""
    others = near_duplicates(docs, percent=80).where("not kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without passages that occur elsewhere too; a document that is nothing else goes."""
    cleaned = remove_repeated_passages(_carried(docs), carry=("_row",)).where("n_removed = 0 or n_removed < n_words")
    return _with_text(cleaned, F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("_row.text")), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with a mark in place of each secret."""
    return _with_text(secrets_found(_carried(docs)), redacted(F.col("text"), F.col("secrets")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents' token pieces and their places in training sequences."""
    return packed(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written once and read by the next."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
