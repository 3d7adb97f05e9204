"""Secret scans against plain searches. All credentials here are made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest

from revlens.llm import secret_scan

EXAMPLES = {
    "assign": ["password=hunter2hunter2", "API_KEY: 'abcdefgh'", 'apikey" = "12345678'],
    "access": ["AKIA" + "Z" * 12],
    "hex": ["0123456789abcdef" * 2],
    "private_key": ["-----BEGIN PRIVATE KEY-----", "-----BEGIN RSA PRIVATE KEY-----"],
    "code_host": ["ghp_" + "a1" * 18],
    "chat": ["xoxb-1234567890-abc"],
    "maps": ["AIza" + "b" * 35],
    "signed": ["eyJhbGciOiJI.eyJzdWIiOiIx.c2lnbmF0dXJl"],
    "login": ["https://user:pass-word@example.org/"],
}


def plain_search(text):
    found = []
    for order, rule in enumerate(secret_scan.RULES):
        for m in re.finditer(rule.pattern, text or ""):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), order, rule.kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_all_kinds(spark):
    rng = np.random.default_rng(6)
    words = ["token", "secret", "key", "ünï", "pass", "word", "=", ":", "abc", "AKIA", "deadbeef", "\n", "tok"]
    texts = [None, "", "ab", "secret=short", "secret=token:abcdefghij", "ſecret=abcdefghij", "é" * 50 + " PassWord = 'abcdefgh'"]
    texts += [f"ä {example} b" for examples in EXAMPLES.values() for example in examples]
    texts += [" ".join(rng.choice(words, 30)) for _ in range(200)] + ["".join(rng.choice(words, 30)) for _ in range(200)]
    texts.append("plain words " * 500_000 + "token=abcdefgh1")  # longer than a slice
    df = spark.createDataFrame([*((i, t, "x") for i, t in enumerate(texts)), (None, "token=abcdefgh", "x")], "doc_id long, text string, spans string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.scan(df).collect()}
    assert got.pop(None) == [("assign", 0, 14)]
    assert got == {i: plain_search(t) for i, t in enumerate(texts)}
    assert {kind for spans in got.values() for kind, _, _ in spans} == set(EXAMPLES)
    assert secret_scan.scan(df.where("false")).collect() == []


@pytest.mark.parametrize("kind", EXAMPLES)
def test_matches_contain_the_trigrams_asked_for(kind):
    query = secret_scan.trigram_query(next(r.pattern for r in secret_scan.RULES if r.kind == kind))
    wanted = sorted(secret_scan.trigrams(query))
    texts = [e.encode() for e in EXAMPLES[kind]] + [b"nothing here"]
    found = secret_scan.search(query, secret_scan.index(texts, wanted, secret_scan.number_trigrams(wanted)), len(texts))
    assert found.tolist() == list(range(len(texts) - bool(wanted)))


@pytest.mark.parametrize("pattern, query", [
    ("abcd", ("all", ("abc", "bcd"))),
    ("(abc|xyz)[0-9]*", ("any", ("abc", "xyz"))),
    ("(?:abc.+|xyz)", ("any", ("abc", "xyz"))),
    ("a[bB]c?", None),
    ("(abc)?d", None),
    ("x(abc)+", "abc"),
    ("(abc)*|def", None),
])
def test_trigram_queries(pattern, query):
    assert secret_scan.trigram_query(pattern) == query
