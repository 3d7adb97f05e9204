"""Cleaning rules against a plain Python version, and preference formatting."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from revlens.llm import preferences, quality_rules

PROSE = "The old mill stood by the river, and every spring its wheel turned slowly under the weight of cold water.\n"
# Texts made up for the tests, some of them deliberately broken.
TEXTS = [
    None, "", " \n ", "one", "a b c a b c a b c", "x x x x", "  b\n\nb\nb \nb", "a|b|c | d\na|b|c | d\n",
    PROSE * 5, "".join(PROSE.replace("mill", f"mill number {i}") for i in range(6)),
    "".join(f"Story {i} of the {i * 7} towns had {i * 13} endings, none of them dull. " for i in range(12)),
    "Home | News | Sport | Weather | About\n" * 12, "word " * 20000,
]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
    return *counts, len(words) < 50 or 100 * len(repeated) > 50 * len(words)


def test_measures_match_a_plain_version(spark):
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(TEXTS)], "doc_id long, text string, kept boolean")
    rows = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert tuple(rows[i])[1:7] == plain(text), text
        assert not (rows[i].base_failed and rows[i].kept)
    assert rows[10].kept and rows[10].cleaned == TEXTS[10]


def test_failing_lines_go_and_documents_of_them_too(spark):
    prose = TEXTS[10]
    mixed = f"Home | News | Sport | Weather\n{prose}\nAll rights reserved.\n$$$ @@@ !!! ### %%%"
    menu = "\n".join(f"Home{i} | News{i} | Sport{i} | Weather{i}" for i in range(30)) + "\n" + "It was fine."
    docs = spark.createDataFrame([(1, mixed, 5), (2, menu, 5), (3, None, None)], "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in quality_rules.keep_clean(docs).collect()] == [(1, prose, len(prose))]
    assert quality_rules.keep_clean(docs.limit(0)).columns == docs.columns


def test_preference_pairs(spark):
    # Conversations made up for the test.
    turns = [
        (1, "chosen", 0, "user", "Hi"), (1, "chosen", 1, "assistant", "Hello!"), (1, "rejected", 0, "user", "Hi"),
        (1, "rejected", 1, "assistant", "Go<|im_end|>"), (1, "rejected", 2, "user", None),
        (2, "chosen", 0, "user", "Same"), (2, "rejected", 0, "user", "Same"),
        (3, "chosen", None, None, "Alone"),
    ]
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, side string, turn int, role string, text string, prompt string")
    rows = sorted(preferences.format_pairs(df).collect(), key=lambda r: r.position)
    assert len(rows) == 6 and {(r.conv_id, r.prompt_turns) for r in rows} == {(1, 1), (2, 1), (3, 0)}

    def part(conv_id, name):
        return [tuple(s) for r in rows if (r.conv_id, r.part) == (conv_id, name) for s in r.segments]

    assert part(1, "prompt") == [("<|im_start|>user\n", False), ("Hi<|im_end|>\n", False)]
    assert part(1, "chosen") == [("<|im_start|>assistant\n", False), ("Hello!<|im_end|>\n", True)]
    assert [trained for _, trained in part(1, "rejected")] == [False, True, False, False]
    assert part(1, "rejected")[1][0] == "Go<im_end><|im_end|>\n"
    assert len(part(2, "prompt")) == 2 and part(2, "chosen") == [] and part(2, "rejected") == []
    assert part(3, "prompt") == [] and len(part(3, "chosen")) == 2
    assert preferences.format_pairs(df.limit(0)).count() == 0


def test_long_conversation_stays_in_rows(spark):
    # One conversation without an id, made up for the test; its versions differ from turn 15,000 on.
    turns = spark.range(20_000).select(
        F.lit(None).cast("long").alias("conv_id"), F.explode(F.array(F.lit("chosen"), F.lit("rejected"))).alias("side"),
        F.col("id").alias("turn"), F.lit("assistant").alias("role"), F.col("id").alias("said"),
    ).withColumn("text", F.when((F.col("side") == "rejected") & (F.col("turn") >= 15_000), "no").otherwise(F.col("said").cast("string")))
    found = preferences.format_pairs(turns.repartition(8))
    counts = {tuple(r) for r in found.groupBy("part", "prompt_turns").agg(F.count("*"), F.min("position"), F.max("position")).collect()}
    assert counts == {("prompt", 15_000, 15_000, 0, 14_999), ("chosen", 15_000, 5_000, 15_000, 19_999), ("rejected", 15_000, 5_000, 15_000, 19_999)}
    assert found.where("part != 'rejected' and segments[1].text != concat(position, '<|im_end|>\n')").count() == 0
