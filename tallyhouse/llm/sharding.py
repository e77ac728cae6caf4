"""Shards by jump consistent hashing, with gapless places inside each shard.

A key starts in shard 0 and jumps forward by hashed steps; its shard is the last one reached below
the number of shards. The jumps depend on the key alone, so one more shard only takes the keys whose
next jump lands on it, and no ring table is kept. All work is done by Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.places import with_places


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0, of a key among ``shards``; null keys share one shard.

    From shard b the next jump goes to floor((b + 1) / u), with u uniform in (0, 1] drawn from the
    key and b. Each jump moves forward, so ``shards`` steps always reach the end."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def step(state: Column, _: Column) -> Column:
        reached = state["next"]
        draw = F.shiftrightunsigned(F.xxhash64(state["key"], reached), 33) + 1
        jump = F.floor((reached + 1) * F.lit(2.0**31) / draw)
        return F.when(reached < shards, F.struct(state["key"].alias("key"), reached.alias("shard"), jump.alias("next"))).otherwise(state)

    start = F.struct(F.xxhash64(key).alias("key"), F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step, lambda state: state["shard"].cast("int"))


def assign_shards(rows: DataFrame, key_col: str, shards: int) -> DataFrame:
    """Adds ``shard``, ``grown_shard`` (the shard if there were one more) and ``slot``, the row's
    place in its shard, without gaps from 0. Rows with equal keys share a shard."""
    return with_places(
        rows.withColumns({
            "shard": jump_shard(F.col(key_col), shards), "grown_shard": jump_shard(F.col(key_col), shards + 1),
        }), "shard", "slot",
    )


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's id, ``size`` (UTF-8 bytes of the text and one more), ``text_crc32``, ``law``,
    ``shard``, ``slot`` and ``grown_shard``.

    The law is ``key``: the id and the number of shards decide, whatever else the table holds. A null
    text counts as empty. Rows without an id share one shard."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return assign_shards(
        docs.select(
            F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        ),
        id_col, shards,
    ).select(id_col, "size", "text_crc32", "law", "shard", "slot", "grown_shard")
