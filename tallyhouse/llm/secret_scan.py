"""Secrets in texts: fixed patterns, and random strings told from ordinary words.

Two character Markov models, one of random strings and one of ordinary identifiers, are counted from
labelled samples. A long string is a secret if its log-likelihood ratio is high enough. Both the
counting and the scan are Spark expressions; the models reach the plan as one literal table with a
weight for each pair of characters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Assignments of a value to a name that promises a secret; the second group is the value.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LEAST = 8
#: The other kinds, in the order in which spans with one start are listed.
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
#: Strings that the models judge.
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: Least mean log-likelihood ratio of a secret, in nats for each pair of characters.
THRESHOLD = 0.7


def _matches(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Leftmost non-overlapping matches with their places: what lies between matches gives the starts."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    empty = F.expr("cast(array() as array<struct<start: int, rank: int, end: int, kind: string, value: string>>)")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda value, before: F.struct(value.alias("value"), before.alias("before")))
    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(empty)


def _pairs(value: Column) -> Column:
    """The number of each neighbouring pair of characters."""
    def place(at: Column) -> Column:
        return F.instr(F.lit(ALPHABET), F.substring(value, at, F.lit(1))) - 1

    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda at: place(at) * len(ALPHABET) + place(at + 1))


def train_models(samples: DataFrame, value_col: str = "value", secret_col: str = "secret") -> list[float]:
    """Weight of each pair of characters: how much likelier the second follows the first in a random
    string than in an ordinary identifier, as a logarithm.

    ``samples`` holds strings and whether each is a secret. Other characters than those of
    ``ALPHABET`` are left out, as are null and shorter strings than two characters. Each pair counts
    once more than seen, so without samples of a label its model is uniform."""
    size = len(ALPHABET)
    value = F.regexp_replace(F.col(value_col), "[^A-Za-z0-9+/_=-]", "")
    counts = (
        samples.select(value.alias("value"), F.col(secret_col).alias("secret")).where(F.length("value") > 1)
        .select("secret", F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("secret", "pair").count().collect()
    )
    seen = {True: [1.0] * size**2, False: [1.0] * size**2}
    for row in counts:
        seen[row["secret"]][row["pair"]] += row["count"]
    chance = {
        label: [n / total for first in range(size) for total in [sum(of[first * size:(first + 1) * size])] for n in of[first * size:(first + 1) * size]]
        for label, of in seen.items()
    }
    return [math.log(a / b) for a, b in zip(chance[True], chance[False])]


def labelled_samples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Samples from texts: values that the fixed patterns find are secrets, other words of eight or
    more characters are ordinary."""
    text = F.col(text_col)
    secret = F.concat(
        F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), *(F.regexp_extract_all(text, F.lit(p), F.lit(0)) for p in (ACCESS, HEX))
    )
    rest = text
    for pattern in (ASSIGN, ACCESS, HEX):
        rest = F.regexp_replace(rest, pattern, " ")
    return docs.select(F.explode(secret).alias("value"), F.lit(True).alias("secret")).union(
        docs.select(F.explode(F.regexp_extract_all(rest, F.lit("[A-Za-z0-9_-]{8,}"), F.lit(0))), F.lit(False))
    )


def find_secrets(docs: DataFrame, weights: list[float], text_col: str = "text", spans_col: str = "secrets") -> DataFrame:
    """Adds an array of (start, end, kind, value) over each whole text, by start and then kind.

    Kinds: ``assign``, a value of eight or more characters given to a telling name; ``access``, a cloud
    access key; ``hex``, 32 or more hexadecimal digits; ``random``, another string that the models take
    for random. Places are code points from 0, the end exclusive. Spans of one kind never overlap, and
    random ones overlap no others. A null or empty text has none. All other columns stay."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    table = F.expr("array(" + ",".join(f"{w:.4f}D" for w in weights) + ")")
    assigned = F.filter(
        _matches(text, ASSIGN, "assign", 0),
        lambda span: F.length(F.regexp_extract(span["value"], ASSIGN, 2)) >= ASSIGN_LEAST,
    )

    def ratio(value: Column) -> Column:
        return F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + F.get(table, pair)) / (F.length(value) - 1)

    fixed = docs.withColumn("_fixed", F.concat(assigned, _matches(text, ACCESS, "access", 1), _matches(text, HEX, "hex", 2)))
    others = F.filter(
        _matches(text, CANDIDATE, "random", 3),
        lambda span: ~F.exists("_fixed", lambda known: (known["start"] < span["end"]) & (span["start"] < known["end"]))
        & (ratio(span["value"]) >= THRESHOLD),
    )
    spans = F.transform(
        F.array_sort(F.concat("_fixed", others)),
        lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"), span["value"].alias("value")),
    )
    return fixed.withColumn(spans_col, spans).drop("_fixed")


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with a mark in place of each span; overlapping spans share one."""
    def add(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], between, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    return F.when(F.size(spans) <= 0, text).otherwise(F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add,
        lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))),
    ))
