"""Near-duplicate groups and the word model against brute force, with odd rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revlens.llm import near_text, near_vectors, pitman_yor


def smallest_linked(links):
    """The smallest index that each row of a symmetric matrix reaches."""
    reach = np.linalg.matrix_power((links | np.eye(len(links), dtype=bool)).astype(float), len(links)) > 0
    return reach.argmax(axis=1)


def plain_shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [near_text.BLOCK, 300])  # the small one cuts lists into several blocks
def test_near_texts(spark, monkeypatch, block):
    monkeypatch.setattr(near_text, "BLOCK", block)
    monkeypatch.setattr(near_text, "TEXTS_PER_TASK", 3)  # groups of copies are dealt to several tasks
    rng = np.random.default_rng(1)
    texts = [None, "", " \n", "one two", "One  TWO", "one"]
    for _ in range(4):  # texts made up of random words, and copies with a few words changed
        words = rng.integers(0, 5000, 80).astype(str)
        for changes in (0, 0, 1, 2, 3, 4, 4, 5, 6):
            copy = words.copy()
            copy[rng.integers(0, 80, changes)] = "new"
            texts.append(" ".join(copy))
    texts.append(" ".join(rng.integers(0, 5000, 300_000).astype(str)))  # a very long one
    texts.append(texts[-1] + " end")
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame([*rows, (None, "one", "x")], "doc_id long, text string, component string")
    sets = [plain_shingles(t) for t in texts]
    links = np.array([[bool(a) and 100 * len(a & b) >= 75 * len(a | b) for b in sets] for a in sets])
    got = {r.doc_id: r for r in near_text.group(df).collect()}
    assert len(got) == len(rows) + 1 and got[None].kept
    assert [got[i].component_id for i in range(len(texts))] == smallest_linked(links).tolist()
    assert [got[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    assert near_text.group(df.where("false")).collect() == []


@pytest.mark.parametrize("bucket, block", [(near_vectors.BUCKET, near_vectors.BLOCK), (8, 5)])  # the small ones make several of each
def test_near_vectors(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(near_vectors, "BUCKET", bucket)
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, 16))
    vectors = (centres[rng.integers(0, 5, 60)] + rng.normal(0, 0.13, (60, 16))).tolist()
    vectors[40:50] = [vectors[40]] * 10  # copies
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(60 + i, v, 0) for i, v in enumerate(odd)] + [(65, vectors[0], None)]
    got = {r.vec_id: r for r in near_vectors.group(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    units = near_vectors.unit_rows(np.array(vectors))
    links = (units @ units.T >= 0.98) & (np.arange(60)[:, None] % 2 == np.arange(60) % 2)
    assert [got[i].n_links for i in range(60)] == (links.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(60)] == smallest_linked(links).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(60, 66))
    assert near_vectors.group(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).collect() == []


def test_word_model(spark):
    texts = ["the cat sat on the mat", "The dog sat on the log", None, "", "the cat sat", "wholly unknown words"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts * 3)], "doc_id long, text string, n_tokens string")
    learn = F.col("doc_id") % 6 < 5

    def words(t):
        return [*(t or "").lower().split(), ""]

    counts = Counter(w for t in texts[:5] * 3 for w in words(t))
    total = sum(counts.values())
    scored = pitman_yor.score(df, learn).collect()
    assert sorted(r.doc_id for r in scored) == list(range(18))
    for r in scored:
        own = words(texts[r.doc_id % 6])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert abs(r.base_score - base) < 1e-6 and r.score < 0
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
    assert pitman_yor.score(df.where("false"), learn).collect() == []
    nothing = pitman_yor.score(df, F.lit(None).cast("boolean")).collect()
    assert len(nothing) == df.count() and all(r.n_known == 0 and math.isfinite(r.score) for r in nothing)


def test_word_model_chances_add_up_to_one(spark):
    learned = ["the cat sat on the mat", "the dog sat on the log", "", "the cat sat on the cat"] * 3
    known = sorted({w for t in learned for w in t.split()})
    # Every known word, an end and one unknown word after every known and one unknown word.
    asked = [f"{before} {word}" for before in [*known, "new"] for word in [*known, "other"]]
    df = spark.createDataFrame([(i, t, i < len(learned)) for i, t in enumerate(learned + asked)], "key long, text string, learn boolean")

    tables = pitman_yor.Tables(spark)
    pairs = tables.save(pitman_yor.count_pairs(df, 3), "pairs")
    chances, _ = pitman_yor.learn_chances(pairs, 3, tables)
    found = {}
    for r in pairs.join(chances, ["part", "piece"]).collect():
        arrays = [np.frombuffer(r[name], kind).tolist() for name, kind in [*pitman_yor.PAIR_TYPES.items(), ("chance", np.float32)]]
        found.update({(word, before, ending): chance for word, before, ending, _, chance in zip(*arrays)})
    # After the start of a text, too, come all known words, an unknown one and an end.
    sums = Counter()
    for (_, before, ending), chance in found.items():
        sums[before, ending] += chance
    complete = [s for context, s in sums.items() if sum(c[1:] == context for c in found) == len(known) + 2]
    assert len(complete) == len(known) + 1 and np.allclose(complete, 1, atol=1e-5)


def test_word_model_learns_which_word_follows(spark):
    # Both first words end alike, so that only the whole word tells what follows.
    df = spark.createDataFrame([(0, "bold cat"), (1, "cold dog")] * 30 + [(2, "bold dog"), (3, "cold cat")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in pitman_yor.score(df, F.col("doc_id") < 2).collect()}
    assert min(scores[0], scores[1]) > max(scores[2], scores[3]) + 1


def test_word_model_deals_frequent_words_and_pairs_to_pieces(spark, monkeypatch):
    """Frequent words in many slices score as they do in one."""
    rng = np.random.default_rng(3)
    texts = [" ".join(["so"] * 40 + rng.integers(0, 50, 40).astype(str).tolist()) for _ in range(60)] + ["so " * 100_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    whole = {r.doc_id: r for r in pitman_yor.score(df, F.col("doc_id") % 5 > 0).collect()}
    monkeypatch.setattr(pitman_yor, "SLICE_BYTES", 500)
    monkeypatch.setattr(pitman_yor, "LEAST_PARTS", 20)
    for r in pitman_yor.score(df, F.col("doc_id") % 5 > 0).collect():
        assert r[:4] == whole[r.doc_id][:4] and math.isclose(r.base_score, whole[r.doc_id].base_score, rel_tol=1e-9)
        assert math.isclose(r.score, whole[r.doc_id].score, rel_tol=0.02)


def test_word_model_matches_plain_restaurants():
    """Chances when all who eat the same share a table, against sums over plain lists of customers."""
    rng = np.random.default_rng(4)
    pairs = Counter(zip(rng.integers(0, 12, 150).tolist(), rng.integers(0, 9, 150).tolist()))  # of a word and the one before
    pairs[12, 0] = 0  # asked for, but never learned
    arrays = {"word": [w for w, _ in pairs], "before": [b for _, b in pairs], "ending": [b % 3 for _, b in pairs], "n": list(pairs.values())}
    data = [np.array(values, pitman_yor.PAIR_TYPES[name]).tobytes() for name, values in arrays.items()]
    part = pitman_yor.Part(pa.table({"part": [0] * 4, "name": list(arrays), "number": [0] * 4, "data": data}), 1)
    part.share_table()
    sizes = pitman_yor.Sizes.of(np.array(part.measure()))
    found = part.chance(sizes, np.bincount(part.context, part.n), np.bincount(part.context, part.tables))[part.row]

    classes, parent = Counter(), Counter()
    for (word, before), n in pairs.items():
        classes[word, before % 3] += n > 0
    for (word, _), n in classes.items():
        parent[word] += n > 0

    def chance(own, everyone, discount, passed_on):
        new_table = pitman_yor.STRENGTH + discount * sum(n > 0 for n in everyone)
        return (own - discount * (own > 0) + new_table * passed_on) / (pitman_yor.STRENGTH + sum(everyone))

    for ((word, before), n), value in zip(pairs.items(), found):
        top = chance(parent[word], list(parent.values()), sizes.parent_discount, 1 / 13)  # twelve known words and an unknown one
        same_class = [m for (_, ending), m in classes.items() if ending == before % 3]
        middle = chance(classes[word, before % 3], same_class, sizes.discount, top)
        assert value == pytest.approx(chance(n, [m for (_, b), m in pairs.items() if b == before], sizes.pair_discount, middle))


def test_seating_follows_chances_worked_out_one_by_one():
    customers, weight, discount = 12, 1.5, 0.6
    chances = {1: 1.0}  # by number of tables
    for seated in range(1, customers):
        after = Counter()
        for tables, p in chances.items():
            new = weight / (weight + seated - discount * tables)
            after[tables + 1] += p * new
            after[tables] += p * (1 - new)
        chances = after
    opened = pitman_yor.seat(np.full(100_000, float(customers)), np.full(100_000, weight), discount, np.random.default_rng(6))
    assert all(abs((opened == tables).mean() - p) < 0.01 for tables, p in chances.items())
