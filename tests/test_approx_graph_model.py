"""Queries without exact SQL: approximate summaries within their stated
error, graph results against brute force, the sentiment model on held-out
years, and the sample's size per category."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from revlens.operators import graph
from revlens import queries as q
from revlens.plans import approx, etl, extracts, sentiment
from revlens.sources.schemas import PRODUCT_SCHEMA, REVIEW_SCHEMA

from conftest import data_dir, duck


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_distinct_reviewers_within_ten_percent(spark, folder):
    got = {tuple(r[:3]): r[3] for r in q.approx_distinct_reviewers_per_category_month(spark, folder).collect()}
    exact = {tuple(r[:3]): r[3] for r in duck(folder).execute(approx.APPROX_DISTINCT_REVIEWERS_EXACT_SQL).fetchall()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(1, 0.1 * n)


def test_price_quantiles_are_members_with_small_rank_error(spark, folder):
    enriched = q.enriched_reviews(spark, folder).where(F.col("price").isNotNull())
    prices = defaultdict(list)
    for row in enriched.select("main_cat", "price").collect():
        prices[row.main_cat].append(row.price)
    for row in q.approx_price_quantiles_per_category(spark, folder).collect():
        values = sorted(prices[row.main_cat])
        n = len(values)
        assert row.n == n
        for est, p in ((row.p50, 0.5), (row.p90, 0.9)):
            assert est in values
            lo, hi = values.index(est) + 1, n - values[::-1].index(est)
            allowed = max(1, 0.01 * n)
            assert lo - allowed <= p * n <= hi + allowed


def test_heavy_reviewers_bounds(spark, folder):
    log = pd.read_parquet(f"{folder}/review_log.parquet")
    n, truth = len(log), Counter(log.reviewerID)
    got = {r.reviewerID: r.reviews for r in q.approx_heavy_reviewers(spark, folder).collect()}
    assert all(key in got for key, c in truth.items() if c >= 0.001 * n)
    assert all(truth[key] >= 0.0009 * n and abs(got[key] - truth[key]) <= 0.0001 * n for key in got)


def test_reviews_per_product_bounds(spark, folder):
    log = pd.read_parquet(f"{folder}/review_log.parquet")
    n, truth = len(log), Counter(log.asin)
    got = {r.asin: r.reviews for r in q.approx_reviews_per_product(spark, folder).collect()}
    assert len(got) == 100
    hundredth = sorted(truth.values(), reverse=True)[99]
    assert all(truth[a] <= est <= truth[a] + 0.001 * n for a, est in got.items())
    assert all(a in got for a, c in truth.items() if c > hundredth + 0.002 * n)


def test_heavy_reviewers_with_few_counters_on_odd_rows(spark):
    odd = data_dir("odd")
    log = pd.read_parquet(f"{odd}/review_log.parquet")
    n, truth = len(log), Counter(log.reviewerID)
    raw = etl.clean_reviews(spark.read.parquet(f"{odd}/review_log.parquet")).repartition(6)
    got = {r.reviewerID: r.reviews for r in approx.approx_heavy_reviewers(raw, share=0.005, counters=400).collect()}
    slack = n / 401
    assert all(key in got for key, c in truth.items() if c >= 0.005 * n)
    assert all(truth[key] >= 0.005 * n - slack and abs(got[key] - truth[key]) <= slack / 2 + 1 for key in got)


def test_stratified_sample_size_per_category(spark, folder):
    enriched = q.enriched_reviews(spark, folder)
    sizes = {r.main_cat: r["count"] for r in enriched.groupBy("main_cat").count().collect()}
    sample = q.stratified_review_sample(spark, folder)
    kept = {r.main_cat: r["count"] for r in sample.groupBy("main_cat").count().collect()}
    for cat, m in sizes.items():
        assert abs(kept.get(cat, 0) - 0.01 * m) <= 4 * math.sqrt(0.01 * m) + 1
    assert sample.subtract(enriched.select(*sample.columns)).count() == 0


def test_every_pair_has_the_same_chance_in_the_sample(spark):
    """Products with one to four records: draws before the join give each record number its share."""
    reviews = spark.range(40_000).select(
        F.concat(F.lit("p"), F.col("id") % 4).alias("asin"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in REVIEW_SCHEMA if f.name != "asin"]
    )
    products = spark.createDataFrame([(f"p{p}", "t", f"b{n}", "c", 1.0) for p in range(4) for n in range(p + 1)], PRODUCT_SCHEMA).coalesce(1)
    kept = Counter((r.asin, r.brand) for r in approx.stratified_review_sample(reviews, products, fraction=0.2).collect())
    assert len(kept) == 10 and all(abs(n - 2000) < 5 * math.sqrt(1600) for n in kept.values())


def _components(nodes, edges):
    parent = {v: v for v in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in nodes:
        groups[find(v)].append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_co_review_components_brute_force(spark):
    odd = data_dir("odd")
    log = pd.read_parquet(f"{odd}/review_log.parquet")
    first, edges = {}, []
    for asin, rid in zip(log.asin, log.reviewerID):
        if rid is None:
            continue
        edges.append((first.setdefault(rid, asin), asin))
    want = _components(set(log.asin), edges)
    got = {r.asin: (r.component, r.size) for r in q.co_review_components(spark, odd).collect()}
    assert got == want


def test_co_purchase_components_brute_force(spark):
    odd = data_dir("odd")
    meta = pd.read_parquet(f"{odd}/product_meta.parquet")
    nodes, edges = set(meta.asin), []
    for asin, bought, viewed in zip(meta.asin, meta.also_buy, meta.also_view):
        for links in (bought, viewed):
            for other in [] if links is None else links:
                if other is not None:
                    nodes.add(other)
                    edges.append((asin, other))
    got = {r.asin: (r.component, r.size) for r in q.co_purchase_components(spark, odd).collect()}
    assert got == _components(nodes, edges)


def test_family_sentiment_follows_ratings(spark, folder):
    """Every review of the families counts once, and the positive ones are about those rated 4 or 5."""
    got = {tuple(r[:3]): r for r in q.family_sentiment_trend(spark, folder).collect()}
    sql = f"SELECT family, reviewYear, reviewMonth, count(*), count(*) FILTER (WHERE overall >= 4) FROM ({extracts.SENTIMENT_INPUT_EXTRACTS_SQL}) GROUP BY ALL"
    want = {tuple(r[:3]): r[3:] for r in duck(folder).execute(sql).fetchall()}
    assert {at: r.reviews for at, r in got.items()} == {at: n for at, (n, _) in want.items()}
    assert all(r.positive_share == r.positive / r.reviews for r in got.values())
    total, rated_well = (sum(w[i] for w in want.values()) for i in (0, 1))
    assert abs(sum(r.positive for r in got.values()) - rated_well) < 0.1 * total
    assert sum(abs(r.positive - want[at][1]) for at, r in got.items()) < 0.15 * total


def test_sentiment_model_on_held_out_years(spark, folder):
    pred = q.review_sentiment_model(spark, folder)
    reviews = q.clean_reviews(spark, folder)
    label = F.when(F.col("overall") >= 4, 1).when(F.col("overall") <= 2, 0)
    labelled = reviews.where(F.col("reviewYear").between(2017, 2018) & label.isNotNull())
    rows = pred.collect()
    assert len(rows) == labelled.count()
    assert all((r.prediction == 1) == (r.probability >= 0.5) for r in rows)
    keyed = labelled.select("asin", "reviewerID", "unixReviewTime", label.alias("label")).dropDuplicates(
        ["asin", "reviewerID", "unixReviewTime"]
    )
    accuracy = pred.join(keyed, ["asin", "reviewerID", "unixReviewTime"]).agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double"))
    ).first()[0]
    assert accuracy >= 0.85


def test_sentiment_texts_are_dealt_by_size(spark, monkeypatch):
    class Kept:
        def fit(self, texts):
            return texts

    monkeypatch.setattr(sentiment, "sentiment_pipeline", Kept)
    monkeypatch.setattr(sentiment, "TEXT_PER_TASK", 1000, raising=False)
    rows = [("", "x" * 99, 5.0, 2015)] * 100
    reviews = spark.createDataFrame(rows, "summary string, reviewText string, overall double, reviewYear int").coalesce(1)
    sizes = [len(part) for part in sentiment.train_sentiment_model(reviews).rdd.glom().collect()]
    assert sum(sizes) == 100 and max(sizes) <= 15


def test_also_buy_rank_brute_force(spark):
    odd = data_dir("odd")
    meta = pd.read_parquet(f"{odd}/product_meta.parquet")
    links = set()
    for asin, bought in zip(meta.asin, meta.also_buy):
        for other in [] if bought is None else bought:
            if other is not None:
                links.add((asin, other))
    nodes = sorted({v for e in links for v in e})
    n = len(nodes)
    out = Counter(a for a, _ in links)
    score = {v: 1 / n for v in nodes}
    for _ in range(3000):
        dangling = sum(score[v] for v in nodes if out[v] == 0)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for a, b in links:
            new[b] += 0.85 * score[a] / out[a]
        done = sum(abs(new[v] - score[v]) for v in nodes) < 1e-14
        score = new
        if done:
            break
    got = {r.asin: r.score for r in q.also_buy_rank(spark, odd).collect()}
    assert set(got) == set(score)
    assert max(abs(got[v] - score[v]) for v in nodes) < 1e-10


def test_model_after_graph_jobs_in_one_session(spark, folder):
    # Iterative graph jobs and the sentiment model share sessions in practice.
    q.also_buy_rank(spark, data_dir("sf0.001")).count()
    assert q.review_sentiment_model(spark, data_dir("sf0.001")).count() > 0


def test_pagerank_leaves_edges_in_place(spark, monkeypatch):
    plans = []
    materialise = graph._materialise

    def record(df, *metrics):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialise(df, *metrics)

    monkeypatch.setattr(graph, "_materialise", record)
    monkeypatch.setattr(graph, "partitions_for", lambda rows: 3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("d", "a")], "src string, dst string")
        scores = {r.node: r.score for r in graph.pagerank(edges, tol=1e-3).collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert abs(sum(scores.values()) - 1) < 1e-9 and min(scores, key=scores.get) == "d"
    # The only shuffle of an iteration adds up the scores that reach each node.
    assert plans[-1].count("Exchange") == 1, plans[-1]
    assert spark.conf.get("spark.sql.adaptive.enabled") == adaptive
