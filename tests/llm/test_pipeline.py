"""The way from raw documents to packed sequences: what each stage removes, and that all else arrives whole."""

from __future__ import annotations

from collections import Counter

import numpy as np

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_clean_documents_arrive_once(spark, scratch):
    rng = np.random.default_rng(7)
    # Two languages, made up for the test out of different syllables.
    syllables = {"a": ["ba", "do", "ga", "ko", "da", "bo", "go", "ka"], "b": ["li", "me", "ni", "re", "le", "mi", "ne", "ri"]}

    def prose(lang):
        return " ".join("".join(word) for word in rng.choice(syllables[lang], (120, 3)))

    texts = [prose("ab"[i % 2]) for i in range(20)]
    removed = [
        texts[0],  # an exact copy
        texts[1].rsplit(" ", 2)[0] + " lime nire",  # a near copy
        "few words",
        None,
        "",
        "bago " * 200,
        "\n".join(["home | news | shop | help | sign in"] * 10 + [texts[2][:100]]),
        " ".join(rng.integers(1000, 10_000, 80).astype(str)),  # no language
    ]
    rows = [(i, t, "ab"[i % 2] if i < 16 else None, "hot" if i % 3 else None, len(t or "")) for i, t in enumerate(texts + removed)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in pieces} == set(range(20))
    placed = Counter()
    for r in pieces:
        placed[r.doc_id, r.doc_tokens] += r.length
    assert len(placed) == 20 and all(n == tokens for (_, tokens), n in placed.items())


def test_no_documents(spark, scratch):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
