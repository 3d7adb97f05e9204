"""Skew-safe joins, ranking, frequent-item summaries and graph iterations,
each checked against a brute-force answer on rows the test builds."""

from __future__ import annotations

import contextlib
import io
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revlens.operators.graph import connected_components, fixed_partitions, pagerank, with_component_sizes
from revlens.operators.joins import broadcast_if_small, hot_keys, skew_join
from revlens.operators.ranking import top_k, top_k_per_group
from revlens.operators.sketches import frequent_items

from conftest import as_multiset


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    # One key holds a third of the rows; NULL keys and repeated rows included.
    keys = ["hot"] * 300 + [f"k{rng.randrange(40)}" for _ in range(580)] + [None] * 20
    facts = spark.createDataFrame([(k, i % 13, "x" if i % 50 else None) for i, k in enumerate(keys)],
                                  "key string, v int, t string")
    dims = spark.createDataFrame(
        [("hot", "a"), ("hot", "b"), ("k1", "c"), ("k2", "d"), ("k2", "d"), (None, "n"), ("zz", "z")],
        "key string, attr string",
    )
    return facts, dims


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_equals_plain_join(skewed, how):
    facts, dims = skewed
    got = skew_join(facts, dims, "key", how, rows_per_task=25).collect()
    want = facts.join(dims, "key", how).collect()
    assert as_multiset(got) == as_multiset(want)


def test_hot_keys_are_bounded(skewed):
    facts, _ = skewed
    hot = {r["key"]: r["__skew_buckets"] for r in hot_keys(facts, ["key"], 100).collect()}
    assert hot == {"hot": 3}
    assert hot_keys(facts, ["key"], 10_000).count() == 0


def test_top_k_with_ties(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 5), ("d", 1), (None, 3)], "k string, n int")
    got = top_k(df, [F.col("n").desc(), F.col("k").asc_nulls_last()], 3).collect()
    assert [r.k for r in got] == ["c", "a", "b"]
    grouped = spark.createDataFrame(
        [("x", "a", 2), ("x", "b", 2), ("x", "c", 1), ("y", "d", 9)], "g string, k string, n int"
    )
    got = top_k_per_group(grouped, ["g"], [F.col("n").desc(), F.col("k").asc()], 1).collect()
    assert sorted((r.g, r.k) for r in got) == [("x", "a"), ("y", "d")]


def test_frequent_items_bounds(spark):
    rng = random.Random(3)
    values = ["heavy"] * 400 + ["warm"] * 120 + [f"u{rng.randrange(900)}" for _ in range(1480)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "key string").repartition(4)
    summary, rows, decrement = frequent_items(df, "key", k=20)
    truth = Counter(values)
    assert rows == len(values)
    assert decrement <= rows / 21
    lower = {r.key: r.lower for r in summary.collect()}
    for key, n in truth.items():
        assert lower.get(key, 0) <= n <= lower.get(key, 0) + decrement
    assert "heavy" in lower and "warm" in lower


def test_connected_components_brute_force(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("e", "d"), ("f", "f"), ("c", "a"), ("x", "y")]
    df = spark.createDataFrame(edges, "src string, dst string")
    nodes = spark.createDataFrame([("lonely",), ("a",)], "node string")
    labels = connected_components(df, nodes, rows_per_task=2)
    got = {r.node: (r.component, r.size) for r in with_component_sizes(labels, rows_per_task=2).collect()}
    assert got == {
        "a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2),
        "x": ("x", 2), "y": ("x", 2), "lonely": ("lonely", 1),
    }


@pytest.mark.parametrize("jump_after", [None, 0, 4])
def test_long_chain_converges(spark, jump_after):
    # The smallest id sits at one end, so its label must travel the whole chain.
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(30)]
    df = spark.createDataFrame(chain, "src string, dst string")
    labels = connected_components(df, jump_after=jump_after, rows_per_task=5)
    assert {r.component for r in labels.collect()} == {"n000"}
    assert labels.count() == 31


def _pagerank_brute_force(edges, d=0.85):
    links = set(edges)
    nodes = sorted({x for e in links for x in e})
    n = len(nodes)
    out = Counter(a for a, _ in links)
    score = {v: 1 / n for v in nodes}
    for _ in range(2000):
        dangling = sum(score[v] for v in nodes if out[v] == 0)
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for a, b in links:
            new[b] += d * score[a] / out[a]
        if sum(abs(new[v] - score[v]) for v in nodes) < 1e-14:
            return new
        score = new
    return score


def test_pagerank_brute_force(spark):
    # Repeated edge a->b, self-links c->c (twice) and f->f, dangling target z.
    edges = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c"), ("c", "c"), ("c", "c"),
             ("e", "z"), ("f", "f")]
    got = {r.node: r.score for r in pagerank(spark.createDataFrame(edges, "src string, dst string")).collect()}
    want = _pagerank_brute_force(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node, score in want.items():
        assert abs(got[node] - score) < 1e-9


def _explained(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(True)
    return buf.getvalue().lower()


def test_iterations_broadcast_only_marked_tables(spark):
    table = spark.range(10)
    with fixed_partitions(spark, 2):
        assert "broadcast" not in _explained(table.join(spark.range(5), "id"))
        assert "broadcast" in _explained(table.join(F.broadcast(spark.range(5)), "id"))
    assert "broadcast" in _explained(table.join(spark.range(5), "id"))


def test_broadcast_only_when_small(spark):
    assert "broadcast" in _explained(broadcast_if_small(spark.range(10), max_rows=10))
    big = broadcast_if_small(spark.range(100), max_rows=10)
    assert "broadcast" not in _explained(big)
    assert big.count() == 100
