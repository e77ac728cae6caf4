"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id.

    ``links`` has two columns of ids, ``a`` and ``b``; order, repeats and self-links do not matter.
    Returns ``id`` and ``component``. Each step takes the smallest label among the neighbours and
    then the label of that label, so a chain of n links needs about log(n) steps. The smallest
    labels come from partial aggregates, so one id may hold any share of the links.
    """
    edges = stored(
        links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links"
    )
    labels = stored(edges.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        near = (
            edges.join(labels.select(F.col("id").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "id").select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        further = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        moved = stored(
            lower.join(further, "component")
            .select("id", "old", F.least("component", "next").alias("component")), "labels"
        )
        labels = moved.select("id", "component")
        if moved.where("component <> old").isEmpty():
            return labels
