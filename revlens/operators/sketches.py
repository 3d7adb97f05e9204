"""Frequent-item summaries in bounded memory.

``frequent_items`` runs a Misra-Gries summary with ``k`` counters over every
partition (each task holds at most ``k`` counters plus one Arrow batch), then
merges the partition summaries with an ordinary distributed aggregation. For
every key the merged counter ``lower`` is a lower bound of its true count and
``lower + decrement`` an upper bound, where ``decrement`` (the same for all
keys) is at most ``n / (k + 1)`` for ``n`` rows. A key missing from the result
has a true count of at most ``decrement``.

Reference: Misra and Gries, "Finding repeated elements" (1982); the merge
follows Agarwal et al., "Mergeable summaries" (2012).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.sources import storage

_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("lower", T.LongType()),
        T.StructField("decrement", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


def _summarize(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        decrement = 0
        rows = 0
        for batch in batches:
            keys = batch["key"]
            rows += len(keys)
            counts = counts.add(keys.dropna().value_counts(), fill_value=0).astype("int64")
            if len(counts) > k:
                cut = int(counts.nlargest(k + 1).iloc[-1])
                counts = counts - cut
                counts = counts[counts > 0]
                decrement += cut
        out = pd.DataFrame({"key": counts.index.astype(object), "lower": counts.values.astype("int64")})
        out["decrement"] = 0
        out["rows"] = 0
        totals = pd.DataFrame({"key": [None], "lower": [0], "decrement": [decrement], "rows": [rows]})
        yield pd.concat([out, totals], ignore_index=True)

    return run


def frequent_items(df: DataFrame, key: str, k: int) -> tuple[DataFrame, int, int]:
    """Mergeable Misra-Gries summary of ``df[key]`` with ``k`` counters per task.

    Returns ``(summary, rows, decrement)``: ``summary`` has one row per
    surviving key with ``lower`` (a lower bound of its count); ``rows`` counts
    all rows (NULL keys included) and ``decrement`` is the largest possible
    undercount of any key. The per-partition summaries (at most ``k`` rows per
    task) are computed once and saved with a reliable checkpoint in the
    session's checkpoint folder, so the summary survives the loss of an
    executor without a rescan.
    """
    storage.ensure_checkpoint_dir(df.sparkSession)
    partial = (
        df.select(F.col(key).cast("string").alias("key"))
        .mapInPandas(_summarize(k), _SUMMARY_SCHEMA)
        .checkpoint(eager=True)
    )
    totals = partial.where(F.col("key").isNull()).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("decrement"), F.lit(0)).alias("decrement"),
    ).first()
    summary = partial.where(F.col("key").isNotNull()).groupBy("key").agg(F.sum("lower").alias("lower"))
    return summary, int(totals["rows"]), int(totals["decrement"])
