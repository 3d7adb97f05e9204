"""Sinks for curated tables, extracts and reports.

No writer overwrites: an existing target is an error, so a rerun never
silently replaces published data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from revlens.sources import storage
from revlens.sources.schemas import PRODUCT_SCHEMA, REVIEW_SCHEMA, conform


def write_products(df: DataFrame, path: str) -> None:
    """Curated products as Parquet, one folder per ``main_cat``.

    Rows are rebalanced on the category first, so each task writes to few
    folders and a large category is still split over several files. A missing
    column is an error, others are left out."""
    conform(df, PRODUCT_SCHEMA).hint("rebalance", "main_cat").write.mode("errorifexists").partitionBy("main_cat").parquet(path)


def write_reviews(df: DataFrame, path: str) -> None:
    """Curated reviews as Parquet, one folder per review year and month.

    Undated rows land in the NULL (default) partition. Rows are rebalanced on
    the partition keys first, so each task writes to few folders and a busy
    month is still split over several tasks and files. A missing column is an
    error, others are left out.
    """
    (
        conform(df, REVIEW_SCHEMA)
        .hint("rebalance", "reviewYear", "reviewMonth")
        .write.mode("errorifexists")
        .partitionBy("reviewYear", "reviewMonth")
        .parquet(path)
    )


def write_extract(df: DataFrame, path: str) -> None:
    """An unpartitioned Parquet extract."""
    df.write.mode("errorifexists").parquet(path)


def publish_single_json(df: DataFrame, out_dir: str, name: str, order=None) -> str:
    """Publish ``df`` as the single JSON Lines file ``<out_dir>/<name>.json``.

    The rows are gathered into one partition only at the sink (so upstream
    stages keep their parallelism), sorted there when ``order`` is given, written
    into a private staging folder, and the one part file is renamed into place.
    Nothing else under ``out_dir`` is touched. An existing target is an error.
    """
    spark = df.sparkSession
    target = f"{out_dir.rstrip('/')}/{name}.json"
    if storage.exists(spark, target):
        raise FileExistsError(target)
    staging = f"{out_dir.rstrip('/')}/_staging-{name}-{uuid.uuid4().hex[:12]}"
    single = df.repartition(1)
    if order is not None:
        single = single.sortWithinPartitions(*order)
    single.write.mode("errorifexists").json(staging)
    parts = [n for n in storage.list_names(spark, staging) if n.startswith("part-")]
    if len(parts) == 1:
        storage.rename(spark, f"{staging}/{parts[0]}", target)
    elif not parts:
        # An empty report still gets a (empty) file.
        storage.create_empty(spark, target)
    else:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    storage.remove_own(spark, staging)
    return target
