"""Recommendations, product sets, topics, bursts and distributed ranks."""

from __future__ import annotations

import datetime
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens import queries as q
from revlens.operators.ranking import centred_ranks
from revlens.plans import baskets, bursts, etl, forecast, ratings, reports, wording
from revlens.sources.readers import SourceTables

from conftest import as_multiset


@pytest.fixture(scope="module")
def reviews(spark, odd):
    return etl.clean_reviews(SourceTables(spark, odd).review_log())


# ---------------------------------------------------------------- recommendations


# ---------------------------------------------------------------- product sets


def test_product_sets_match_brute_force(spark):
    rng = np.random.default_rng(9)
    products = [f"p{i}" for i in range(8)]
    people = {f"r{i}": {p for p in products if rng.random() < 0.35} for i in range(60)}
    rows = [(r, a) for r, own in people.items() for a in own] * 2 + [("r0", None), (None, "p1")]
    got = {
        (r.others, r.asin): (r.reviewers, r.confidence, r.lift)
        for r in baskets.products_reviewed_together(spark.createDataFrame(rows, "reviewerID string, asin string"), least_reviewers=5).collect()
    }
    held = [own for own in people.values() if own]

    def support(items):
        return sum(set(items) <= own for own in held)

    want = {}
    for size in range(2, 9):
        for items in combinations(products, size):
            for asin in items if support(items) >= 5 else ():
                others = [i for i in items if i != asin]
                confidence = support(items) / support(others)
                want[" ".join(others), asin] = (support(items), confidence, confidence * len(held) / support([asin]))
    assert max(len(others.split()) for others, _ in want) > 1
    assert set(got) == set(want) and all(np.allclose(got[k], want[k]) for k in want)


def test_product_sets_without_any(spark):
    few = spark.createDataFrame([("a", "p"), ("a", "q")], "reviewerID string, asin string")
    assert baskets.products_reviewed_together(few).collect() == []
    assert baskets.products_reviewed_together(few.where("false")).collect() == []


# ---------------------------------------------------------------- topics


def test_topic_shares_add_up_and_stay_the_same(spark, sf0001):
    first, second = (q.review_topics(spark, sf0001).orderBy("family", "reviewYear", "reviewMonth", "topic").collect() for _ in range(2))
    assert first and [r[:6] for r in first] == [r[:6] for r in second]
    assert np.allclose([r.share for r in first], [r.share for r in second])
    months = {}
    for r in first:
        months.setdefault((r.family, r.reviewYear, r.reviewMonth), []).append(r)
    assert all(len(rows) == wording.TOPICS and abs(sum(r.share for r in rows) - 1) < 1e-9 for rows in months.values())
    assert len({r.words for r in first}) == wording.TOPICS


def test_topics_without_reviews(spark, sf0001):
    tables = SourceTables(spark, sf0001)
    nothing = etl.clean_reviews(tables.review_log().where("false"))
    assert wording.review_topics(nothing, etl.clean_products(tables.product_meta()), tables.family_rules()).collect() == []


def test_words_are_runs_of_letters(spark):
    df = spark.createDataFrame([("Über-GUT, 2nd été x_y",), (None,), ("42",)], "text string")
    assert [r[0] for r in df.select(wording.words_of(F.col("text"))).collect()] == [["über", "gut", "nd", "e", "té", "x", "y"], [], []]


# ---------------------------------------------------------------- bursts


def test_bursts_are_found_where_they_were_planted(spark):
    start = datetime.date(2014, 1, 1)
    even = [(asin, day) for asin in ("steady", "pushed") for day in range(0, 900, 7)]
    pushed = [("pushed", 500 + i % 4) for i in range(20)] + [("pushed", 515)] * 6
    young = [("young", i % 3) for i in range(50)]
    rows = [(a, start + datetime.timedelta(days=d), f"r{i}") for i, (a, d) in enumerate(even + pushed + young)]
    df = spark.createDataFrame(rows + rows[-5:] + [("pushed", None, "r")], "asin string, reviewTime date, reviewerID string")
    got = sorted(bursts.review_bursts(df).collect())
    assert {r.asin for r in got} == {"pushed"}
    assert got[0].first_day == start + datetime.timedelta(days=494) and got[0].usual == 1.0
    assert sum(r.reviews for r in got) >= 26


# ---------------------------------------------------------------- ratings


def test_core_is_what_repeated_removal_leaves(spark, reviews):
    pairs = {tuple(r) for r in reviews.select("reviewerID", "asin").distinct().collect()}
    # A chain that falls apart one link at a time.
    chain = [(f"c{i}", f"p{i + j}") for i in range(12) for j in range(5)]
    rows = reviews.unionByName(spark.createDataFrame(chain, "reviewerID string, asin string"), allowMissingColumns=True)
    got = ratings.five_core_reviews(rows)
    while True:
        people, products = Counter(r for r, _ in pairs), Counter(a for _, a in pairs)
        left = {(r, a) for r, a in pairs if people[r] >= 5 and products[a] >= 5}
        if left == pairs:
            break
        pairs = left
    assert pairs and as_multiset(got.collect()) == as_multiset(r for r in reviews.collect() if (r.reviewerID, r.asin) in pairs)
    assert ratings.five_core_reviews(rows.where("reviewerID like 'c%'")).count() == 0


def test_fair_ratings_solve_the_equations(spark):
    rng = np.random.default_rng(11)
    rows = [(f"p{p}", f"r{r}", float(s)) for p, r, s in zip(rng.integers(0, 15, 400) ** 2 % 15, rng.integers(0, 40, 400), rng.integers(1, 6, 400))]
    products, people = sorted({a for a, _, _ in rows}), sorted({r for _, r, _ in rows})
    stars = np.array([s for _, _, s in rows])
    design = np.array([[a == p for p in products] + [r == p for p in people] for a, r, _ in rows], dtype=float)
    solution = np.linalg.solve(design.T @ design + 5 * np.eye(design.shape[1]), design.T @ (stars - stars.mean()))
    df = spark.createDataFrame(rows, "asin string, reviewerID string, overall double")
    got = {r.asin: r for r in ratings.fair_product_ratings(df).collect()}
    assert np.allclose([got[p].fair_rating for p in products], solution[: len(products)] + stars.mean(), atol=1e-5)
    assert sum(r.reviews for r in got.values()) == 400
    assert {r.fair_rating for r in ratings.fair_product_ratings(df.withColumn("overall", F.lit(4.0))).collect()} == {4.0}
    assert ratings.fair_product_ratings(df.where("false")).collect() == []


def test_forecast_beats_last_year(spark, odd, reviews):
    products = etl.clean_products(SourceTables(spark, odd).product_meta())
    counts = {tuple(r[:3]): r[3] for r in reports.category_count(reviews, products).collect()}
    got = {tuple(r[:3]): r[3] for r in forecast.review_forecast(reviews, products).collect()}
    known = {c for c, year, month in counts if year and (year, month) < (2017, 10)}
    assert set(got) == {(c, 2017 + (m > 12), (m - 1) % 12 + 1) for c in known for m in range(10, 22)}
    assert sum(abs(n - counts.get(at, 0)) for at, n in got.items()) <= sum(
        abs(counts.get((c, y - 1, m), 0) - counts.get((c, y, m), 0)) for c, y, m in got
    )
    past = reviews.where("reviewYear < 2017 or reviewYear = 2017 and reviewMonth < 10")
    assert {tuple(r[:3]): r[3] for r in forecast.review_forecast(past, products).collect()} == pytest.approx(got)


# ---------------------------------------------------------------- ranks


def test_ranks_of_a_group_in_many_tasks(spark):
    rng = np.random.default_rng(10)
    rows = [("big" if i % 10 else None, int(v), int(w)) for i, (v, w) in enumerate(zip(rng.integers(0, 400, 3000), rng.integers(1, 4, 3000)))]
    got = {(r.g, r.v): r.place for r in centred_ranks(spark.createDataFrame(rows, "g string, v int, w int"), "g", "v", "w").collect()}
    values = np.repeat([v for g, v, _ in rows if g], [w for g, _, w in rows if g])
    for v in np.unique(values):
        rank = (values < v).sum() + ((values == v).sum() + 1) / 2
        assert got["big", v] == 2 * rank - (len(values) + 1)
