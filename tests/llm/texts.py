"""Made-up texts for the tests: random words, with the odd rows that every operator must accept."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, shard string, length int, kept string"


def words(seed: int, count: int) -> list[str]:
    """Random lower-case words, the same for the same seed."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(count)]


def table(spark: SparkSession, texts: dict[int | None, str | None]) -> DataFrame:
    """Documents with extra columns whose names clash with those of results."""
    rows = [(key, text, "x", 1, None) for key, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


ODD = {1: None, 2: "", 3: " \t\n\r ", 4: "one", 5: "é ß \U0001f600 日本", None: "no id here", 6: "a " * 30_000, 7: "z" * 100_000}
