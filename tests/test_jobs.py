"""Publishing jobs: write, read back, restart."""

from __future__ import annotations

import gzip
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revlens.operators.families import builtin_rules
from revlens.plans import bursts, etl, extracts, jobs, reports
from revlens.sources import writers
from revlens.sources.readers import SourceTables, read_products, read_raw_products, read_raw_reviews, read_reviews
from revlens.sources.schemas import PRODUCT_COLUMNS, REVIEW_COLUMNS

from conftest import as_multiset


@pytest.fixture(scope="module")
def small(spark, sf0001):
    tables = SourceTables(spark, sf0001)
    return tables.review_log(), tables.product_meta()


def _write_jsonl_gz(path, df):
    rows = [r.asDict(recursive=True) for r in df.collect()]
    with gzip.open(path, "wt") as fh:
        for row in rows:
            fh.write(json.dumps(row) + "\n")


def test_gzip_json_products_round_trip(spark, scratch, small):
    _, raw_products = small
    os.makedirs(f"{scratch}/raw")
    # Extra fields a dump may carry are ignored by the explicit schema.
    _write_jsonl_gz(f"{scratch}/raw/part-0.json.gz", raw_products.withColumn("salesRank", F.lit("x")))
    raw = read_raw_products(spark, f"{scratch}/raw")
    jobs.clean_products_job(raw, f"{scratch}/products", rejects_out=f"{scratch}/rejects")
    stored = read_products(spark, f"{scratch}/products")
    expected = etl.clean_products(raw_products)
    assert expected.where("main_cat = ''").count() > 0
    assert as_multiset(stored.collect()) == as_multiset(expected.select(PRODUCT_COLUMNS).collect())
    assert any(name.startswith("main_cat=") for name in os.listdir(f"{scratch}/products"))
    rejects = spark.read.parquet(f"{scratch}/rejects")
    assert rejects.count() + stored.count() == raw_products.count()
    with pytest.raises(Exception):
        jobs.clean_products_job(raw, f"{scratch}/products")


def test_reviews_partitioned_with_null_partition(spark, scratch, small):
    raw_reviews, _ = small
    os.makedirs(f"{scratch}/raw")
    _write_jsonl_gz(f"{scratch}/raw/part-0.json.gz", raw_reviews)
    jobs.clean_reviews_job(read_raw_reviews(spark, f"{scratch}/raw"), f"{scratch}/reviews")
    stored = read_reviews(spark, f"{scratch}/reviews")
    assert as_multiset(stored.collect()) == as_multiset(etl.clean_reviews(raw_reviews).collect())
    assert "reviewYear=__HIVE_DEFAULT_PARTITION__" in os.listdir(f"{scratch}/reviews")
    assert stored.where(F.col("reviewYear").isNull()).count() > 0


def test_year_tables_and_consolidation(spark, scratch, small):
    raw_reviews, _ = small
    tables = jobs.year_tables_job(raw_reviews, f"{scratch}/reviews", range(2000, 2019))
    assert tables[0] == f"{scratch}/reviews_2000"
    one = read_reviews(spark, jobs.year_table_path(f"{scratch}/reviews", 2016))
    assert as_multiset(one.collect()) == as_multiset(etl.clean_reviews_for_year(raw_reviews, 2016).collect())
    jobs.consolidate_reviews(spark, tables, f"{scratch}/all")
    merged = read_reviews(spark, f"{scratch}/all")
    dated = etl.clean_reviews(raw_reviews).where(F.col("reviewYear").between(2000, 2018))
    assert as_multiset(merged.collect()) == as_multiset(dated.collect())
    # Inputs are left in place.
    assert all(os.path.isdir(t) for t in tables)


def test_per_year_job_writes_sibling_table(spark, scratch, small):
    raw_reviews, _ = small
    path = jobs.clean_reviews_for_year_job(raw_reviews, f"{scratch}/reviews", 2017)
    assert path.endswith("reviews_2017")
    assert read_reviews(spark, path).where(F.col("reviewYear") != 2017).count() == 0


def test_resume_after_interrupted_year(spark, scratch, small):
    raw_reviews, _ = small
    cleaned = etl.clean_reviews(raw_reviews)
    out = f"{scratch}/resume"
    # A previous run finished 2015 and stopped half-way through 2016: part of
    # 2016 is on disk without its progress record.
    (
        cleaned.where(F.col("reviewYear") == 2015)
        .write.partitionBy("reviewYear", "reviewMonth")
        .parquet(f"{out}/table")
    )
    spark.createDataFrame([(2015,)], "reviewYear int").write.json(f"{out}/_progress/2015")
    (
        cleaned.where((F.col("reviewYear") == 2016) & (F.col("reviewMonth") <= 6))
        .write.mode("append").partitionBy("reviewYear", "reviewMonth")
        .parquet(f"{out}/table")
    )
    table = jobs.resume_review_etl(raw_reviews, out)
    assert as_multiset(read_reviews(spark, table).collect()) == as_multiset(cleaned.collect())
    # A second run with the same arguments changes nothing.
    jobs.resume_review_etl(raw_reviews, out)
    assert as_multiset(read_reviews(spark, table).collect()) == as_multiset(cleaned.collect())


def test_publish_reports(spark, scratch, small):
    raw_reviews, raw_products = small
    reviews, products = etl.clean_reviews(raw_reviews), etl.clean_products(raw_products)
    os.makedirs(f"{scratch}/out/keep")
    summary = {r.report: r.rows for r in jobs.publish_reports(reviews, products, f"{scratch}/out").collect()}
    assert set(summary) == set(reports.REPORTS)
    for name, df in reports.all_reports(reviews, products).items():
        path = f"{scratch}/out/{name}.json"
        assert os.path.isfile(path)
        stored = spark.read.schema(df.schema).json(path)
        assert summary[name] == stored.count() == df.count()
        assert as_multiset(stored.collect()) == as_multiset(df.collect())
    assert os.path.isdir(f"{scratch}/out/keep")
    ordered = [r["count"] for r in spark.read.json(f"{scratch}/out/top_5_brand_with_5_4_rating.json").collect()]
    assert ordered == sorted(ordered, reverse=True)
    with pytest.raises(FileExistsError):
        jobs.publish_reports(reviews, products, f"{scratch}/out")


def test_empty_report_still_gets_a_file(spark, scratch):
    empty = spark.createDataFrame([], "main_cat string, count bigint")
    path = writers.publish_single_json(empty, scratch, "nothing")
    assert os.path.isfile(path) and os.path.getsize(path) == 0


def test_family_extract_folders(spark, scratch, small):
    raw_reviews, raw_products = small
    reviews, products = etl.clean_reviews(raw_reviews), etl.clean_products(raw_products)
    rules = builtin_rules(spark)
    written = jobs.family_extracts_job(reviews, products, rules, scratch)
    families = ["echo", "fire_tv_stick", "fire_tv", "fire_tablets", "security_cameras", "tap", "kindle"]
    assert sorted(written) == sorted(families)
    for family, path in written.items():
        stored = spark.read.parquet(path)
        assert stored.columns == REVIEW_COLUMNS
        want = extracts.extract_family(reviews, products, family)
        assert as_multiset(stored.collect()) == as_multiset(want.collect())
    with pytest.raises(FileExistsError):
        jobs.family_extracts_job(reviews, products, rules, scratch)


def test_family_names_that_partition_folders_escape(spark, scratch, small):
    raw_reviews, raw_products = small
    reviews, products = etl.clean_reviews(raw_reviews), etl.clean_products(raw_products)
    rules = builtin_rules(spark, ["echo", "kindle"])
    names = {"echo": "kid's tablets", "kindle": "a=b: 100%"}
    renamed = rules.replace(names, subset=["family"])
    written = jobs.family_extracts_job(reviews, products, renamed, scratch)
    for family, name in names.items():
        want = extracts.extract_family(reviews, products, family).count()
        assert want > 0 and spark.read.parquet(written[name]).count() == want
    assert sorted(os.listdir(scratch)) == sorted(names.values())
    with pytest.raises(ValueError):
        jobs.family_extracts_job(reviews, products, rules.replace("echo", "a/b", subset=["family"]), f"{scratch}/other")


def test_curated_tables_need_all_columns(spark, scratch, small):
    raw_reviews, raw_products = small
    with pytest.raises(ValueError, match="price"):
        writers.write_products(etl.clean_products(raw_products).drop("price"), f"{scratch}/products")
    with pytest.raises(ValueError, match="vote"):
        writers.write_reviews(etl.clean_reviews(raw_reviews).drop("vote"), f"{scratch}/reviews")
    writers.write_products(etl.clean_products(raw_products).withColumn("extra", F.lit(1)), f"{scratch}/products")
    assert spark.read.parquet(f"{scratch}/products").columns == ["asin", "title", "brand", "price", "main_cat"]


def test_raw_to_reports(spark, scratch, sf0001):
    tables = SourceTables(spark, sf0001)
    raw_products, raw_reviews, rules = tables.product_meta(), tables.review_log(), tables.family_rules()
    got = {(r.kind, r.output): r.rows for r in jobs.raw_to_reports(spark, raw_products, raw_reviews, rules, scratch).collect()}
    products, reviews = etl.clean_products(raw_products), etl.clean_reviews(raw_reviews)
    families = extracts.extract_families(reviews, products, rules)
    want = {
        ("table", "products"): (read_products(spark, f"{scratch}/products"), products),
        ("table", "reviews"): (read_reviews(spark, f"{scratch}/reviews"), reviews),
    }
    for name, df in reports.all_reports(reviews, products).items():
        want["report", name] = spark.read.schema(df.schema).json(f"{scratch}/reports/{name}.json"), df
    for (family,) in rules.select("family").distinct().collect():
        own = families.where(F.col("family") == family).drop("family")
        want["extract", family] = spark.read.parquet(f"{scratch}/extracts/{family}"), own
    assert set(got) == set(want) and len(got) == 2 + 9 + 7
    for output, (stored, expected) in want.items():
        rows = as_multiset(stored.collect())
        assert rows == as_multiset(expected.collect()) and got[output] == len(rows), output
    with pytest.raises(Exception):
        jobs.raw_to_reports(spark, raw_products, raw_reviews, rules, scratch)


def test_update_reports(spark, scratch, small):
    raw_reviews, raw_products = small
    later = F.coalesce(F.col("unixReviewTime") >= 1_514_764_800, F.lit(False))
    jobs.all_reports_pipeline(spark, raw_products, raw_reviews.where(~later), scratch)
    products = etl.clean_products(raw_products)
    old_files = {os.path.join(p, f) for p, _, files in os.walk(f"{scratch}/reviews") for f in files if f.startswith("part-")}
    got = {r.report: r for r in jobs.update_reports(spark, raw_reviews.where(later), scratch).collect()}
    stored = read_reviews(spark, f"{scratch}/reviews")
    assert as_multiset(stored.collect()) == as_multiset(etl.clean_reviews(raw_reviews).collect())
    assert all(os.path.exists(f) for f in old_files)
    before = reports.all_reports(etl.clean_reviews(raw_reviews.where(~later)), products)
    after = reports.all_reports(etl.clean_reviews(raw_reviews), products)
    assert set(got) == set(after)
    for name, df in after.items():
        now, then = Counter(as_multiset(df.collect())), Counter(as_multiset(before[name].collect()))
        published = spark.read.schema(df.schema).json(f"{scratch}/reports/{name}.json")
        assert Counter(as_multiset(published.collect())) == now
        assert got[name][1:] == (now.total(), (now - then).total(), (then - now).total())


def test_trusted_ratings_keep_every_review(spark, scratch, odd):
    reviews = etl.clean_reviews(SourceTables(spark, odd).review_log())
    summary = jobs.trusted_ratings_job(reviews, scratch).agg(F.sum("suspect"), F.sum("reviews")).first()
    suspect, trusted = spark.read.parquet(f"{scratch}/suspect"), read_reviews(spark, f"{scratch}/reviews")
    assert tuple(summary) == (suspect.count(), reviews.count()) and summary[0] > 0
    assert as_multiset(suspect.drop("reasons").unionByName(trusted).collect()) == as_multiset(reviews.collect())
    assert {r for row in suspect.select("reasons").collect() for r in row.reasons} == {"burst", "copied"}
    with pytest.raises(FileExistsError):
        jobs.trusted_ratings_job(reviews, scratch)


def test_whole_reviews_are_not_moved_to_find_suspects(spark, odd):
    reviews = etl.clean_reviews(SourceTables(spark, odd).review_log())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        plan = bursts.with_suspicions(reviews)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin [text_key" in plan and "SortMergeJoin [text_key" not in plan


def test_brand_extract_job(spark, scratch, small):
    raw_reviews, raw_products = small
    reviews, products = etl.clean_reviews(raw_reviews), etl.clean_products(raw_products)
    jobs.brand_extract_job(reviews, products, "Amazon Devices", "Amazon", f"{scratch}/brand")
    want = etl.enriched_reviews(reviews, products).where("main_cat = 'Amazon Devices' AND brand = 'Amazon'")
    assert as_multiset(spark.read.parquet(f"{scratch}/brand").collect()) == as_multiset(want.collect())
    with pytest.raises(Exception):
        jobs.brand_extract_job(reviews, products, "Amazon Devices", "Amazon", f"{scratch}/brand")


def test_brand_batch_folders(spark, scratch, small):
    raw_reviews, raw_products = small
    reviews, products = etl.clean_reviews(raw_reviews), etl.clean_products(raw_products)
    jobs.brand_extracts_batch_job(reviews, products, f"{scratch}/brands", min_reviews=50)
    pairs = extracts.qualifying_brands(reviews, products, 50).collect()
    assert pairs
    for cat, brand in pairs:
        folder = spark.read.parquet(f"{scratch}/brands").where(
            (F.col("category") == cat) & (F.col("brand_folder") == brand)
        )
        want = extracts.extract_brand(reviews, products, cat, brand)
        got = folder.select(*want.columns)
        assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_extract_years_job(spark, scratch, small):
    raw_reviews, raw_products = small
    reviews, products = etl.clean_reviews(raw_reviews), etl.clean_products(raw_products)
    written = jobs.family_extracts_job(reviews, products, builtin_rules(spark, ["echo"]), f"{scratch}/devices")
    jobs.extract_years_job(spark, written["echo"], f"{scratch}/echo_2017_2018")
    got = spark.read.parquet(f"{scratch}/echo_2017_2018")
    want = extracts.extract_years(extracts.extract_family(reviews, products, "echo"))
    assert as_multiset(got.collect()) == as_multiset(want.collect())
    with pytest.raises(Exception):
        jobs.extract_years_job(spark, written["echo"], f"{scratch}/echo_2017_2018")
