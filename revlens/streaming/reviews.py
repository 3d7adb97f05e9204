"""Structured Streaming jobs over arriving raw review files.

Every job reads raw review files with the explicit raw schema as they land in
a folder (``source`` may be a folder or a glob), keeps its progress and any
running state in a checkpoint folder, and can be stopped and started again
with the same arguments without losing or repeating rows:

* the Parquet file sink commits each micro-batch exactly once through its
  metadata log;
* ``foreachBatch`` sinks write one version folder per batch id, so a batch
  replayed after a restart rewrites the same version instead of appending;
* running aggregates and seen-row sets live in the state store inside the
  checkpoint.

``run_available`` drives a job until everything that has arrived is
processed, which is also how a scheduled (rather than always-on) deployment
runs these jobs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from revlens.functions.cleaning import row_fingerprint
from revlens.operators.ranking import top_k
from revlens.plans.etl import clean_reviews
from revlens.plans.reports import category_count
from revlens.sources import storage
from revlens.sources.schemas import RAW_REVIEW_SCHEMA

_VERSION = "batch="


def read_review_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Raw reviews arriving as files under ``source`` (JSON Lines or Parquet)."""
    reader = spark.readStream.schema(RAW_REVIEW_SCHEMA).format(fmt)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source)


def run_available(writer: DataStreamWriter, until_available: bool = True) -> StreamingQuery:
    """Start ``writer``; with ``until_available`` process what has arrived and
    stop (the ``availableNow`` trigger), otherwise keep running."""
    if until_available:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        exc = query.exception()
        if exc is not None:
            raise exc
        return query
    return writer.start()


# ---------------------------------------------------------------- versioned sinks


def latest_version(spark: SparkSession, out: str, before: int | None = None) -> str | None:
    """Path of the newest committed version folder under ``out`` (optionally
    only versions older than batch ``before``)."""
    ids = []
    for name in storage.list_names(spark, out):
        if name.startswith(_VERSION) and name[len(_VERSION):].isdigit():
            bid = int(name[len(_VERSION):])
            if (before is None or bid < before) and storage.exists(spark, f"{out}/{name}/_SUCCESS"):
                ids.append(bid)
    return f"{out}/{_VERSION}{max(ids)}" if ids else None


def _write_version(df: DataFrame, out: str, batch_id: int) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(f"{out}/{_VERSION}{batch_id}")


# ---------------------------------------------------------------- jobs


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def review_ingest_stream(raw: DataFrame, table: str, checkpoint: str) -> DataStreamWriter:
    """Clean arriving reviews and append them to the curated table
    (partitioned by year and month, undated rows in the NULL partition)."""
    return (
        clean_reviews(raw)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
        .partitionBy("reviewYear", "reviewMonth")
        .outputMode("append")
    )


def dedup_review_stream(raw: DataFrame, table: str, checkpoint: str) -> DataStreamWriter:
    """Drop repeated deliveries (rows equal in every raw field, nested fields
    included), then clean and append like :func:`review_ingest_stream`.

    The seen-row set is kept in the state store as 32-byte fingerprints, not
    as whole rows. It grows with every new review, so the session is set to
    keep its streams' state in RocksDB, on disk instead of in memory."""
    raw.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    fingerprinted = raw.withColumn("__fp", row_fingerprint(*raw.columns))
    unique = fingerprinted.dropDuplicates(["__fp"]).drop("__fp")
    return (
        clean_reviews(unique)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
        .partitionBy("reviewYear", "reviewMonth")
        .outputMode("append")
    )


def category_count_stream(raw: DataFrame, products: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Running review counts per category and month against the static
    curated catalogue. Every batch publishes the complete table as version
    ``<out>/batch=<id>``: its own counts added to those of the version before.
    A batch counts per product before it meets the catalogue, so a product
    with most of the reviews is no burden. Late rows count."""

    def update(batch: DataFrame, batch_id: int) -> None:
        counts = category_count(clean_reviews(batch), products)
        previous = latest_version(batch.sparkSession, out, before=batch_id)
        if previous is not None:
            both = counts.unionByName(batch.sparkSession.read.parquet(previous))
            counts = both.groupBy("main_cat", "reviewYear", "reviewMonth").agg(F.sum("count").alias("count"))
        _write_version(counts, out, batch_id)

    return raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)


def _leaderboard_updater(out: str, k: int) -> Callable[[DataFrame, int], None]:
    def update(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed = changed.select("reviewerID", "reviews").persist()
        previous_path = latest_version(spark, out, before=batch_id)
        candidates = changed
        if previous_path is not None:
            previous = spark.read.parquet(previous_path)
            candidates = candidates.unionByName(previous.join(changed.select("reviewerID"), "reviewerID", "left_anti"))
        board = top_k(candidates, [F.col("reviews").desc(), F.col("reviewerID").asc_nulls_last()], k)
        _write_version(board, out, batch_id)
        changed.unpersist()

    return update


def top_reviewers_stream(raw: DataFrame, out: str, checkpoint: str, k: int = 5) -> DataStreamWriter:
    """Running leaderboard of the ``k`` most active reviewers.

    Per-reviewer counts live in the state store; each batch only sees the
    reviewers whose count changed. Counts never decrease, so the new top
    ``k`` is the top ``k`` of the previous board and the changed reviewers:
    no batch ever ranks all reviewers again."""
    counts = raw.groupBy("reviewerID").agg(F.count(F.lit(1)).alias("reviews"))
    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_leaderboard_updater(out, k))
    )


def monthly_counts_watermarked(
    raw: DataFrame, table: str, checkpoint: str, lateness_days: int = 62
) -> DataStreamWriter:
    """Monthly review counts by event time (``unixReviewTime``).

    A review may arrive ``lateness_days`` after the newest one and still
    counts. Months are known by their first day, so the watermark trails the
    newest month by another 31 days. A month is closed and written once (append
    mode) when the watermark passes its start;
    rows that arrive for a month after it has been closed are dropped and
    counted in the query progress as dropped by the watermark. As in any
    Structured Streaming aggregation, a late row that arrives before its month
    has been closed is still counted. Columns ``month_start, reviewYear,
    reviewMonth, reviews``."""
    # Calendar day in UTC from whole days since 1970-01-01, independent of the
    # session time zone; the month start becomes the event-time column.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("unixReviewTime") / 86400).cast("int"))
    months = raw.select(F.trunc(day, "month").alias("month")).where(F.col("month").isNotNull())
    counts = (
        months.select(F.col("month").cast("timestamp").alias("month_start"))
        .withWatermark("month_start", f"{lateness_days + 31} days")
        .groupBy("month_start")
        .agg(F.count(F.lit(1)).alias("reviews"))
        .select(
            "month_start",
            F.year("month_start").alias("reviewYear"),
            F.month("month_start").alias("reviewMonth"),
            "reviews",
        )
    )
    return (
        counts.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
        .outputMode("append")
    )


