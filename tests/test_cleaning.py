"""Cleaning rules, checked value by value with ANSI mode on and off."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from revlens.functions.cleaning import clean_category, parse_price, parse_review_date, read_vote

CATEGORIES = [
    ("Books", "Books"),
    ("Toys &amp; Games", "Toys & Games"),
    ('<img src="a.png" alt="Digital Music"/>', "Digital Music"),
    ('<img alt="Toys &amp; Games"/>', "Toys "),
    ('<img src="a.png"/>', ""),
    ("alternative", "native"),
    ("alt", ""),
    (None, None),
]

PRICES = [
    ("$12.50", 12.5, 12.5),
    ("$10.00 - $20.00", 15.0, 15.0),
    ("$1.00 - $1.01", 1.01, 1.01),
    ("$12.90 - $12.95", 12.93, 12.93),
    ("$7.02 - $18.83", 12.92, 12.92),
    ("1-2-9", 1.5, 1.5),
    ("$5-", None, None),
    ("-5", None, None),
    ("$1,299.00", None, 1299.0),
    ("$1,000.00 - $1,500.00", None, 1250.0),
    (".box-a{margin:0}", 0.0, 0.0),
    ("", 0.0, 0.0),
    (None, 0.0, 0.0),
    (" 12.5 ", 12.5, 12.5),
]

DATES = [
    ("09 13, 2015", datetime.date(2015, 9, 13)),
    ("09 3, 2015", datetime.date(2015, 9, 3)),
    ("9 3, 2015", datetime.date(2015, 9, 3)),
    ("02 29, 2016", datetime.date(2016, 2, 29)),
    ("02 29, 2015", None),
    ("02 30, 2015", None),
    ("02 45, 2016", None),
    ("13 1, 2015", None),
    ("09 3, 2015 extra", None),
    ("2015-09-03", None),
    ("09 3, 20155", None),
    (None, None),
]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_category_rule(spark, ansi):
    df = spark.createDataFrame([(raw,) for raw, _ in CATEGORIES], "raw string")
    got = [r[0] for r in df.select(clean_category(F.col("raw"))).collect()]
    assert got == [want for _, want in CATEGORIES]


def test_price_rule(spark, ansi):
    df = spark.createDataFrame([(raw,) for raw, _, _ in PRICES], "raw string")
    rows = df.select(parse_price(F.col("raw")), parse_price(F.col("raw"), thousands=True)).collect()
    assert [tuple(r) for r in rows] == [(plain, thousands) for _, plain, thousands in PRICES]


def test_date_rule(spark, ansi):
    df = spark.createDataFrame([(raw,) for raw, _ in DATES], "raw string")
    got = [r[0] for r in df.select(parse_review_date(F.col("raw"))).collect()]
    assert got == [want for _, want in DATES]


def test_date_rule_ignores_parser_policy(spark):
    before = spark.conf.get("spark.sql.legacy.timeParserPolicy")
    spark.conf.set("spark.sql.legacy.timeParserPolicy", "LEGACY")
    try:
        test_date_rule(spark, "true")
    finally:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", before)


def test_vote_reading(spark, ansi):
    df = spark.createDataFrame([("3",), ("1,204",), (None,), ("x",), (" 7",)], "v string")
    rows = df.select(read_vote(F.col("v")), read_vote(F.col("v"), thousands=True)).collect()
    assert [tuple(r) for r in rows] == [(3.0, 3.0), (None, 1204.0), (None, None), (None, None), (7.0, 7.0)]
