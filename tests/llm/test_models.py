"""Language labels and quality scores: held-out accuracy and odd rows."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import language, quality_model
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")


@pytest.fixture(scope="module")
def model(docs):
    return language.train(docs.where("doc_id % 2 = 0"), per_language=100)


def test_held_out_languages(docs, model):
    found = language.label(docs.where("doc_id % 2 = 1"), model).join(docs, "doc_id").where("lang is not null")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()


def test_mixed_text_and_odd_rows(spark, docs, model):
    # A mixed text made up of two documents.
    texts = {r.lang: r.text for r in docs.where("n_chars > 600 and lang in ('en', 'es')").limit(40).collect()}
    mixed = " ".join(texts["en"].split()[:60] + texts["es"].split()[:30])
    rows = [(1, mixed, 1.0), (2, None, None), (3, "", 0.0), (4, "12 $ 34", 0.0), (5, "10² ½ ③", 0.0), (None, mixed * 50, 0.0), (1, mixed, 1.0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = language.label(df, model).collect()
    assert len(got) == 7
    first = next(r for r in got if r.doc_id == 1)
    assert first.lang_pred == "en" and [s.lang for s in first.spans] == ["en", "es"] and 0.5 < first.score < 0.9
    assert {(r.lang_pred, r.score) for r in got if r.doc_id in (2, 3, 4, 5)} == {("und", 0.0)}
    assert language.keep_determined(df, model).count() == 3
    assert language.label(df, language.train(df.limit(0).withColumn("lang", F.lit("x")))).where("lang_pred = 'und'").count() == 7


def test_words_are_runs_of_letters():
    assert language.words_of("x² ½ été_où 3d ③a") == ["x", "été", "où", "d", "a"]


def test_every_language_is_learned(spark):
    """More languages than any text mixes, with made-up words."""
    rows = [(i, " ".join(chr(97 + i // 26**k % 26) * 3 for k in range(3)), f"l{i:04d}") for i in range(1100)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == [r[2] for r in rows]


def test_texts_stay_when_no_language_is_known(spark):
    df = spark.createDataFrame([(1, "Some words", None), (2, "12 $ 34", None), (3, None, None), (4, "", None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in language.keep_determined(df, language.train(df)).collect()] == [1]


def test_rare_language_keeps_its_letter_groups(spark):
    rows = [(i, "common words everywhere", "a") for i in range(50)] + [(50, "zyx", "b")]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most_groups=8)
    assert model.languages == ["a", "b"] and {"<zy", "zyx", "yx>"} <= set(model.groups)


def test_best_path_matches_all_paths():
    rng = np.random.default_rng(3)
    for _ in range(200):
        scores = rng.normal(0, 3, (6, 3))

        def value(p):
            return sum(scores[i, k] for i, k in enumerate(p)) - 4 * sum(a != b for a, b in zip(p, p[1:]))

        best = max(value(p) for p in itertools.product(range(3), repeat=6))
        assert value(language.best_path(scores, 4).tolist()) == pytest.approx(best)


def test_held_out_quality(spark, docs):
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet").select("doc_id", "quality")
    measured = quality_model.measure(docs)
    model = quality_model.fit(measured.where("doc_id % 2 = 0").join(labels, "doc_id"), "quality")
    scored = quality_model.score(measured.where("doc_id % 2 = 1"), model).join(labels, "doc_id")
    assert scored.where("(score >= 0.3) = (quality = 1)").count() >= 0.95 * scored.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "x" * 100_000)], "doc_id long, text string")
    assert quality_model.score(quality_model.measure(odd), model).where("score between 0 and 1").count() == 3
    nothing = quality_model.fit(quality_model.measure(odd).withColumn("quality", F.lit(None).cast("int")), "quality")
    assert quality_model.score(quality_model.measure(odd), nothing).where("score = 0.5").count() == 3


def test_scores_match_plain_densities(spark):
    """The discriminant against densities worked out with whole matrices, for labels that texts hardly tell."""
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.integers(0, 10 ** (2 + i % 3), 1 + i % 50).astype(str)) + "!?.A"[i % 4] * (i % 5) for i in range(80)]
    texts += [None, ""]
    labels = rng.integers(0, 2, len(texts))
    rows = [(i, t, y, "x") for i, (t, y) in enumerate(zip(texts, labels.tolist()))]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int, statistics string")
    model = quality_model.fit(quality_model.measure(df).join(df.select("doc_id", "label"), "doc_id"), "label")
    scored = quality_model.score(quality_model.measure(df.union(df.limit(5))), model).collect()

    x = np.array(list(map(quality_model.statistics, texts)))
    classes = [x[labels == label] for label in (0, 1)]
    common = sum(len(c) * np.cov(c.T, bias=True) for c in classes) / len(x)
    density = []
    for c in classes:
        covariance = (1 - quality_model.SHRINKAGE) * np.cov(c.T, bias=True) + quality_model.SHRINKAGE * common
        covariance += np.diag(quality_model.RIDGE * (np.diag(common) + quality_model.RIDGE))
        away = x - c.mean(axis=0)
        distance = (away * np.linalg.solve(covariance, away.T).T).sum(axis=1)
        density.append(np.log(len(c) + 1) - (np.linalg.slogdet(covariance)[1] + distance) / 2)
    expected = 1 / (1 + np.exp(density[0] - density[1]))
    assert len(scored) == len(rows) + 5 and np.ptp(expected) > 0.3
    assert all(r.score == pytest.approx(expected[r.doc_id], abs=1e-6) for r in scored)
