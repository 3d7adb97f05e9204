"""Top-k selection with total, deterministic orders.

Ties at a cut-off are broken by explicit tie-breaker columns, so the same input
always gives the same winners. ``top_k`` plans as Spark's
``TakeOrderedAndProject`` (each task keeps only its own k best rows before one
small merge); ``top_k_per_group`` plans as a window with a group limit, which
Spark also applies before the shuffle, so a large group never travels whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order``."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str | None = None) -> DataFrame:
    """The first ``k`` rows under ``order`` within every ``group``, numbered from 1 in column ``rank`` if it is named."""
    name = rank or _RANK
    w = Window.partitionBy(*group).orderBy(*order)
    best = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return best if rank else best.drop(name)


def centred_ranks(df: DataFrame, group: str, value: str, weight: str) -> DataFrame:
    """Ranks of the values within every group, ties sharing their mean rank: ``group, value, place``.

    A row of ``df`` stands for ``weight`` equal ones. ``place`` is how far the
    rank is from the group's middle rank, doubled, which makes it a whole number.

    Values are dealt to tasks in ranges, so a group may fill many tasks. Each
    task numbers its own values and adds what the ranges before it hold.
    """
    counts = df.groupBy(group, value).agg(F.sum(weight).alias("n"))
    ranges = counts.repartitionByRange(group, value).withColumn("range", F.spark_partition_id()).checkpoint()
    held = ranges.groupBy(group, "range").agg(F.sum("n").alias("held"))
    before = Window.partitionBy(group).orderBy("range")
    offsets = held.select(
        group, "range", (F.sum("held").over(before) - F.col("held")).alias("before"), F.sum("held").over(Window.partitionBy(group)).alias("all")
    )
    up_to = F.sum("n").over(Window.partitionBy(group, "range").orderBy(value))
    numbered = ranges.withColumn("up_to", up_to).join(offsets, [group, "range"])
    # Mean rank of n ties that end at rank r: r - (n - 1) / 2. Middle rank: (all + 1) / 2.
    return numbered.select(group, value, (2 * (F.col("before") + F.col("up_to")) - F.col("n") - F.col("all")).alias("place"))
