"""Quality rules learned as a decision list over text statistics.

The statistics, and the list that judges them, are Spark expressions. The list is learned by
sequential covering from labelled documents: a rule is a conjunction of thresholds, grown condition
by condition on one part of the sample and pruned on the other; documents that it covers are set
aside and the next rule is learned from the rest.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8
SHORTEST_TEXT = 20
MOST_REPEATED_PERCENT = 30

#: What rules compare: name and expression over the statistics.
FEATURES: dict[str, Callable[[], Column]] = {
    "symbols per word": lambda: F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
    "capitals per character": lambda: F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
    "exclamation marks per word": lambda: F.col("n_exclamations") / F.greatest("n_words", F.lit(1)),
    "repeated words per word": lambda: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    "distinct words per word": lambda: F.col("n_distinct_words") / F.greatest("n_words", F.lit(1)),
    "repeated lines": lambda: F.col("n_dup_lines").cast("double"),
    "characters per word": lambda: F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    "words": lambda: F.col("n_words").cast("double"),
}
MOST_RULES = 12
MOST_CONDITIONS = 4
CUTS = 64
#: Least share of bad documents among those that a rule covers, on the pruning part.
PRECISION = 0.9
LEAST_COVERED = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur twice or more, the first one included."""
    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))

        def places(order: Column) -> Column:
            def same(at: Column, other: Column) -> Column:
                return F.coalesce(F.get(order, at)["window"] == F.get(order, other)["window"], F.lit(False))

            twice = F.filter(order, lambda _, at: same(at, at + 1) | same(at, at - 1))
            return F.array_sort(F.transform(twice, lambda item: item["at"]))

        start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        return F.aggregate(
            _let(ordered, places), start,
            lambda state, at: F.struct((state["total"] + at + WINDOW - F.greatest(state["end"], at)).alias("total"), (at + WINDOW).alias("end")),
            lambda state: state["total"],
        )

    def count(hashes: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda at: F.xxhash64(*(F.get(hashes, at + k) for k in range(WINDOW)))
        )
        return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))

    return F.when(F.size(words) > WINDOW, _let(F.transform(words, lambda word: F.xxhash64(word)), count)).otherwise(0)


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds a column ``stats`` with counts over each whole text; a null text counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier line), ``n_repeat_words`` (words in eight-word windows found twice or more),
    ``n_capitals``, ``n_exclamations`` and ``n_distinct_words``."""
    text = F.coalesce(F.col(text_col), F.lit(""))

    def number(characters: str) -> Column:
        return F.length(text) - F.length(F.translate(text, characters, ""))

    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    counts = _let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).alias("n_words"), F.size(F.array_distinct(words)).alias("n_distinct_words"),
        _repeated_words(words).alias("n_repeat_words"),
    ))
    return docs.withColumn("_counts", counts).withColumn("stats", F.struct(
        F.col("_counts.n_words").cast("long").alias("n_words"),
        (F.length(text) - number(" \t\n\x0b\f\r")).cast("long").alias("word_chars"),
        number(SYMBOLS).cast("long").alias("n_symbols"),
        _let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
        F.col("_counts.n_repeat_words").cast("long").alias("n_repeat_words"),
        number(CAPITALS).cast("long").alias("n_capitals"), number("!").cast("long").alias("n_exclamations"),
        F.col("_counts.n_distinct_words").cast("long").alias("n_distinct_words"),
    )).drop("_counts")


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    cut: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.feature] > self.cut if self.above else values[self.feature] <= self.cut

    def expression(self) -> Column:
        return FEATURES[self.feature]() > self.cut if self.above else FEATURES[self.feature]() <= self.cut

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.cut:.4g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows & condition.holds(values)
    return rows


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Rule:
    """Add the condition with the highest information gain until only bad documents are covered."""
    rule: Rule = ()
    while len(rule) < MOST_CONDITIONS and (rows & ~bad).any():
        before, best = np.log2((rows & bad).sum() / rows.sum()), (0.0, None)
        for feature, column in values.items():
            cuts = np.unique(np.quantile(column[rows], np.linspace(0, 1, CUTS + 2)[1:-1], method="lower"))
            order = np.searchsorted(cuts, column[rows], side="left")
            hits = np.cumsum(np.bincount(order, bad[rows], len(cuts) + 1))
            size = np.cumsum(np.bincount(order, minlength=len(cuts) + 1))
            for above, p, n in ((False, hits[:-1], size[:-1]), (True, hits[-1] - hits[:-1], size[-1] - size[:-1])):
                gain = p * (np.log2(np.maximum(p, 1e-9) / np.maximum(n, 1)) - before)
                top = int(gain.argmax()) if len(gain) else 0
                if len(gain) and gain[top] > best[0] + 1e-9:
                    next_value = column[rows & (column > cuts[top])].min(initial=np.inf)
                    middle = (cuts[top] + next_value) / 2 if np.isfinite(next_value) else cuts[top]
                    best = (gain[top], Condition(feature, above, float(middle)))
        if best[1] is None:
            break
        closer = [c for c in rule if (c.feature, c.above) != (best[1].feature, best[1].above)]
        rule, rows = (*closer, best[1]), rows & best[1].holds(values)
    return rule


def learn_rules(labelled: DataFrame, bad_col: str) -> list[Rule]:
    """An ordered list of rules that reject documents, learned from a bounded table of ``stats`` and labels.

    The table is collected, so it must be a sample of known size. Rows with a null label are left out;
    without bad or without good documents no rule is learned."""
    rows = labelled.where(F.col(bad_col).isNotNull()).select(
        F.col(bad_col).cast("boolean").alias("bad"), "stats.*"
    ).select("bad", *(feature().alias(name) for name, feature in FEATURES.items())).collect()
    table = np.array(sorted(map(tuple, rows)), dtype=float).reshape(-1, 1 + len(FEATURES))
    bad, values = table[:, 0] == 1, dict(zip(FEATURES, table[:, 1:].T))
    pruning = np.arange(len(bad)) % 3 == 0
    rest, rules = np.ones(len(bad), dtype=bool), []
    while len(rules) < MOST_RULES and (rest & bad & ~pruning).any():
        rule = _grow(values, bad, rest & ~pruning)
        scored = []
        for length in range(1, len(rule) + 1):
            covered = _covers(rule[:length], values, rest & pruning)
            scored.append(((covered & bad).sum() / max(covered.sum(), 1), -length, (covered & bad).sum()))
        if not scored or max(scored)[0] < PRECISION or max(scored)[2] < LEAST_COVERED:
            break
        rule = rule[:-max(scored)[1]]
        rules.append(rule)
        rest &= ~_covers(rule, values, rest)
    return rules


def keep_by(rules: list[Rule]) -> Column:
    """The decision list over the columns of ``stats``: the first rule that holds rejects, else kept."""
    verdict = F.when(F.lit(False), F.lit(False))
    for first, *others in rules:
        condition = first.expression()
        for other in others:
            condition = condition & other.expression()
        verdict = verdict.when(condition, F.lit(False))
    return verdict.otherwise(F.lit(True))


def judge(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """Adds the columns of ``stats``, ``base_failed`` and ``kept`` to every document.

    A text fails the base rules with fewer than 20 words, or if more than 30 percent of its words lie
    in repeated windows; it is kept if it passes them and the learned list. Columns of ``docs`` with the
    same names are replaced; a null or empty text has no words and fails."""
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclamations", "n_distinct_words"]
    judged = with_statistics(docs, text_col).select(*(c for c in docs.columns if c not in new), "stats.*")
    failed = (F.col("n_words") < SHORTEST_TEXT) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & keep_by(rules))
