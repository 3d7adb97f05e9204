"""Byte-level encoding against the tiktoken library, and packing as a round trip."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm import byte_bpe, packing

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Texts made up for the tests: odd white space, split characters, long runs.
TEXTS = [
    None, "", " ", "\n\n", "a", "It's  two   spaces\n\n \tand tabs \n", "naïve Füße 東京 😀👩‍👩‍👧 ١٢٣",
    "<|endoftext|>x", "x" * 3000, "the cat " * 500, "a\u0085b\u001cc d  e", "é ́a", "A'LL we'll 'S", "aaaa aaaaaaa",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 3 else None, t, None if i % 4 == 0 else f"s{i % 3}", i) for i, t in enumerate(TEXTS + TEXTS[:5])]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids int").repartition(3)


def test_encoding_matches_tiktoken_and_decodes(docs):
    exact = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    coded = byte_bpe.encode(docs, RANKS, spans=True)
    want = {i if i != 3 else None: t or "" for i, t in enumerate(TEXTS + TEXTS[:5])}
    rows = coded.collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = want[row.doc_id]
        assert row.ids == exact.encode_ordinary(text)
        assert "".join(text[s:e] for s, e in zip(row.starts, row.ends)).startswith(text[:1])
        assert [s for s in row.starts] == sorted(row.starts) and (not row.ids or row.ends[-1] == len(text))
    for row in byte_bpe.decode(coded, RANKS).collect():
        assert bytes(row.decoded).decode() == want[row.doc_id]


def test_packing_places_every_token_once(docs):
    window = 64
    packed = packing.pack(docs, WORDS, end_id=1, window=window, piece=16, task_bytes=2000).collect()
    plain = Tokenizer.from_file(WORDS)
    want = sorted(plain.encode(row.text or "", add_special_tokens=False).ids + [1] for row in docs.collect())
    texts: dict = {}
    for row in packed:
        texts.setdefault(row.doc_id, []).append(row)
    got = []
    for pieces in texts.values():
        pieces.sort(key=lambda r: r.start)
        ids, at = [], 0
        for r in pieces:
            assert r.start == at and r.length * 4 == len(r.ids)
            at += r.length
            ids += np.frombuffer(r.ids, "<u4").tolist()
        assert at == pieces[0].doc_tokens
        got.append(ids)
    assert sorted(got) == want
    sequences: dict = {}
    for row in packed:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at == window or at < window and at & (at - 1) == 0


def test_packing_keeps_the_source_mix(spark):
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(300)), lambda i: F.lit("cat")), " ")
    docs = spark.range(400).select(
        F.col("id").alias("doc_id"), words.alias("text"), F.when(F.col("id") % 4 < 3, "big").otherwise("small").alias("source")
    )
    packed = packing.pack(docs, WORDS, end_id=1, piece=64).where("source = 'small'")
    share = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n >= 2048 / 8 and n <= 2048 / 2.5")
    assert share.count() >= 0.9 * (400 * 301 // 2048)


def test_packing_mixes_sources_whose_keys_run_one_after_another(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("cat "), 1500).alias("text"), F.when(F.col("id") < 3000, "big").otherwise("small").alias("source")
    )
    packed = packing.pack(docs, WORDS, end_id=1).where("source = 'small'")
    share = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n >= 2048 / 8 and n <= 2048 / 2.5")
    assert share.count() >= 0.9 * (4000 * 1501 // 2048)


def test_packing_waits_for_a_source_behind_a_long_text():
    queues = packing._Queues(64, 16, 0)
    queues.source("long", 0.5, 0, 1)
    queues.source("short", 0.5, 0, 10)
    queues.add("long", 0, bytes(4 * 320))
    pieces = list(queues.full_windows(0))
    for key in range(1, 11):
        queues.add("short", key, bytes(4 * 32))
        pieces += queues.full_windows(0)
    pieces += queues.rest()
    short = [sum(p[2] for p in pieces if p[4] == i and p[6] == "short") for i in range(10)]
    assert sum(short) == 320 and all(16 <= n <= 48 for n in short[1:-1])


def test_empty_tables(docs):
    none = docs.limit(0)
    assert packing.pack(none, WORDS, end_id=1).count() == 0
    assert byte_bpe.decode(byte_bpe.encode(none, RANKS), RANKS).count() == 0
