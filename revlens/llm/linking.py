"""Groups of linked documents, for link tables that are small next to the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_PARTITION = 25_000


def save(table: DataFrame, rows: int) -> DataFrame:
    """Checkpoint ``table`` in about as many files as ``rows`` rows need, so that later steps stay small."""
    return table.coalesce(max(1, -(-rows // ROWS_PER_PARTITION))).checkpoint()


def components(links: DataFrame, rows: int) -> DataFrame:
    """``node, component`` for the undirected links ``a, b``: the smallest node that each reaches.

    Every round a node takes the smallest label among its neighbours, then that
    label's own label, so that chains shorten by half.
    """
    both = save(links.union(links.select("b", "a")).toDF("node", "other").distinct(), rows)
    labels = save(both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("component")), rows)
    while True:
        offers = both.join(labels.select(F.col("node").alias("other"), "component"), "other").groupBy("node").agg(
            F.min("component").alias("offer")
        )
        near = labels.join(offers, "node").select("node", F.least("component", "offer").alias("component"), F.col("component").alias("before"))
        ahead = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        new = save(near.join(ahead, "component", "left").select("node", F.least("component", "further").alias("component"), "before"), rows)
        labels = new.drop("before")
        if new.where("component != before").isEmpty():
            return labels
