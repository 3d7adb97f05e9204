"""Streaming jobs stopped and restarted over files arriving in batches."""

from __future__ import annotations

import os
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from revlens.plans import etl, reports
from revlens.sources.readers import SourceTables, read_reviews
from revlens.sources.schemas import RAW_REVIEW_SCHEMA
from revlens.streaming import reviews as streams

from conftest import as_multiset

PARTS = 6


@pytest.fixture(scope="module")
def arriving(spark, sf0001, tmp_path_factory):
    """The small review log split into files; the last file repeats rows of
    the first ones (late, repeated deliveries)."""
    raw = SourceTables(spark, sf0001).review_log()
    rows = raw.collect()
    folder = tmp_path_factory.mktemp("arriving")
    chunk = len(rows) // PARTS + 1
    paths = []
    for i in range(PARTS):
        part = rows[i * chunk:(i + 1) * chunk]
        if i == PARTS - 1:
            part = part + rows[:25]
        path = str(folder / f"part-{i:02d}")
        spark.createDataFrame(part, raw.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return raw, rows, paths


def _land(paths, inbox, upto):
    os.makedirs(inbox, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        target = os.path.join(inbox, f"part-{i:02d}.parquet")
        if not os.path.exists(target):
            src = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
            os.link(os.path.join(path, src), target)


def _run_twice(spark, paths, scratch, build):
    """Run the job on half of the files, then again after the rest land."""
    inbox = f"{scratch}/inbox"
    for upto in (PARTS // 2, PARTS):
        _land(paths, inbox, upto)
        stream = streams.read_review_stream(spark, inbox, files_per_batch=1)
        streams.run_available(build(stream))


def test_ingest_restart_no_loss_no_doubles(spark, scratch, arriving):
    raw, rows, paths = arriving
    _run_twice(spark, paths, scratch,
               lambda s: streams.review_ingest_stream(s, f"{scratch}/table", f"{scratch}/ck"))
    got = read_reviews(spark, f"{scratch}/table")
    want = etl.clean_reviews(spark.createDataFrame(rows + rows[:25], raw.schema))
    assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_dedup_across_batches(spark, scratch, arriving):
    raw, rows, paths = arriving
    _run_twice(spark, paths, scratch,
               lambda s: streams.dedup_review_stream(s, f"{scratch}/table", f"{scratch}/ck"))
    got = read_reviews(spark, f"{scratch}/table")
    want = etl.clean_reviews(spark.createDataFrame(rows, raw.schema).distinct())
    assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_category_counts_survive_restart(spark, scratch, arriving, sf0001):
    raw, rows, paths = arriving
    products = etl.clean_products(SourceTables(spark, sf0001).product_meta())
    _run_twice(spark, paths, scratch,
               lambda s: streams.category_count_stream(s, products, f"{scratch}/out", f"{scratch}/ck"))
    got = spark.read.parquet(streams.latest_version(spark, f"{scratch}/out"))
    all_rows = etl.clean_reviews(spark.createDataFrame(rows + rows[:25], raw.schema))
    want = reports.category_count(all_rows, products)
    assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_leaderboard_survives_restart(spark, scratch, arriving):
    raw, rows, paths = arriving
    _run_twice(spark, paths, scratch,
               lambda s: streams.top_reviewers_stream(s, f"{scratch}/out", f"{scratch}/ck"))
    got = spark.read.parquet(streams.latest_version(spark, f"{scratch}/out")).collect()
    all_rows = spark.createDataFrame(rows + rows[:25], raw.schema)
    want = (
        all_rows.groupBy("reviewerID").agg(F.count(F.lit(1)).alias("reviews"))
        .orderBy(F.col("reviews").desc(), F.col("reviewerID").asc()).limit(5).collect()
    )
    assert as_multiset(got) == as_multiset(want)


def test_watermark_closes_months_and_drops_late_rows(spark, scratch):
    day = 86400

    def review(ts):
        # Made-up review row; only the event time matters here.
        return ("A", 5.0, "t", None, "R", "n", "s", ts, True, None, None, None)

    jan, mar, jun = 1_514_764_800, 1_514_764_800 + 59 * day, 1_514_764_800 + 151 * day
    inbox = f"{scratch}/inbox"
    batches = [
        [review(jan), review(jan + day)],
        [review(jun)],
        [review(jan + 2 * day), review(mar)],
        [review(jan + 3 * day)],
    ]
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, RAW_REVIEW_SCHEMA).coalesce(1).write.parquet(f"{inbox}/b{i}")
        time.sleep(1.1)
    stream = streams.read_review_stream(spark, f"{inbox}/*", files_per_batch=1)
    query = streams.run_available(streams.monthly_counts_watermarked(stream, f"{scratch}/table", f"{scratch}/ck"))
    got = [(r.reviewYear, r.reviewMonth, r.reviews) for r in spark.read.parquet(f"{scratch}/table").collect()]
    # January is written once, when the watermark passes it; the row that
    # arrives after that is dropped. March and June are still open at the end.
    assert sorted(got) == [(2018, 1, 3)]
    dropped = sum(p["stateOperators"][0]["numRowsDroppedByWatermark"] for p in query.recentProgress)
    assert dropped == 1


def test_watermark_keeps_rows_within_the_allowance(spark, scratch):
    def at(date):
        # Made-up review row; only the event time matters here.
        seconds = int(datetime.fromisoformat(f"{date}T00:00:00+00:00").timestamp())
        return ("A", 5.0, "t", None, "R", "n", "s", seconds, True, None, None, None)

    inbox = f"{scratch}/inbox"
    for i, date in enumerate(["2018-07-05", "2018-09-01", "2018-07-31", "2018-11-15", "2018-11-16", "2018-07-31"]):
        spark.createDataFrame([at(date)], RAW_REVIEW_SCHEMA).coalesce(1).write.parquet(f"{inbox}/b{i}")
        time.sleep(1.1)
    stream = streams.read_review_stream(spark, f"{inbox}/*", files_per_batch=1)
    streams.run_available(streams.monthly_counts_watermarked(stream, f"{scratch}/table", f"{scratch}/ck"))
    got = [(r.reviewMonth, r.reviews) for r in spark.read.parquet(f"{scratch}/table").collect()]
    assert got == [(7, 2)]


def test_ingest_json_lines_files(spark, scratch, arriving):
    raw, rows, _ = arriving
    inbox = f"{scratch}/inbox"
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], raw.schema).coalesce(1).write.json(f"{inbox}/a")
    stream = streams.read_review_stream(spark, f"{inbox}/*", fmt="json")
    streams.run_available(streams.review_ingest_stream(stream, f"{scratch}/table", f"{scratch}/ck"))
    spark.createDataFrame(rows[half:], raw.schema).coalesce(1).write.json(f"{inbox}/b")
    stream = streams.read_review_stream(spark, f"{inbox}/*", fmt="json")
    streams.run_available(streams.review_ingest_stream(stream, f"{scratch}/table", f"{scratch}/ck"))
    got = read_reviews(spark, f"{scratch}/table")
    want = etl.clean_reviews(spark.createDataFrame(rows, raw.schema))
    assert as_multiset(got.collect()) == as_multiset(want.collect())
