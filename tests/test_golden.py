"""Reports and extracts on a small hand-built catalogue and review set.

The rows exercise the awkward cases: a product listed twice (identical
records), a brand with a trailing line feed, a record without category, a
review of an unknown product, a reviewer with two names, a reviewer without
a name, a vote written with a thousands separator and a 3.5 rating.
"""

from __future__ import annotations

import datetime

import pytest

from revlens.plans import etl, extracts, reports
from revlens.operators.families import builtin_rules
from revlens.sources.schemas import PRODUCT_SCHEMA, REVIEW_SCHEMA

from conftest import as_multiset

AD, EL = "Amazon Devices", "Electronics"

PRODUCTS = [
    ("A1", "Echo Dot", "Amazon", AD, 50.0),
    ("A2", "Fire TV Stick with Echo", "Amazon", AD, 40.0),
    ("A3", "Fire TV Cube", "Amazon", AD, 100.0),
    ("A3", "Fire TV Cube", "Amazon", AD, 100.0),
    ("B1", "Cable", "Acme", EL, 10.0),
    ("B1", "Cable", "Acme", EL, 10.0),
    ("B2", "Screen", "Acme\n", EL, None),
    ("C1", "Stray", "Acme", None, 5.0),
]


def _review(key, asin, rid, name, day, overall, vote):
    d = datetime.date.fromisoformat(day)
    text = f"review {key}"
    return (asin, overall, text, d, rid, name, key, 0, True, vote, d.year, d.month)


REVIEWS = [
    _review("v1", "A1", "U1", "Sam", "2017-01-05", 5.0, "3"),
    _review("v2", "A2", "U1", "S.", "2017-01-20", 4.0, "1,200"),
    _review("v3", "A3", "U2", "Kit", "2018-02-01", 1.0, None),
    _review("v4", "B1", "U2", "Kit", "2018-02-11", 3.0, "7"),
    _review("v5", "B2", "U3", None, "2018-03-01", 3.5, None),
    _review("v6", "C1", "U3", None, "2018-03-02", 5.0, None),
    _review("v7", "ZZ", "U1", "Sam", "2016-12-31", 2.0, "2"),
]


@pytest.fixture(scope="module")
def tables(spark):
    products = spark.createDataFrame(PRODUCTS, PRODUCT_SCHEMA)
    reviews = spark.createDataFrame(REVIEWS, REVIEW_SCHEMA)
    return reviews, products


def rows(df, *cols):
    return as_multiset(df.select(*cols).collect())


def test_enriched(tables):
    got = rows(etl.enriched_reviews(*tables), "summary")
    assert got == as_multiset([("v1",), ("v2",), ("v3",), ("v3",), ("v4",), ("v4",), ("v5",)])


def test_category_count(tables):
    assert rows(reports.category_count(*tables), "main_cat", "reviewYear", "reviewMonth", "count") == as_multiset(
        [(AD, 2017, 1, 2), (AD, 2018, 2, 2), (EL, 2018, 2, 2), (EL, 2018, 3, 1)]
    )


def test_top_reviewers_trend(tables):
    trend = reports.top_5_reviewers_trend(tables[0])
    got = rows(trend, "reviewerID", "reviewYear", "reviewMonth", "count", "reviewerName")
    assert got == as_multiset(
        [
            ("U1", 2016, 12, 1, "Sam"), ("U1", 2016, 12, 1, "S."),
            ("U1", 2017, 1, 2, "Sam"), ("U1", 2017, 1, 2, "S."),
            ("U2", 2018, 2, 2, "Kit"), ("U3", 2018, 3, 2, None),
        ]
    )


def test_top_brands_per_category(tables):
    got = reports.top_5_brands_per_category(*tables).collect()
    assert [tuple(r) for r in got] == [(AD, "Amazon", 4), (EL, "Acme", 2), (EL, "Acme", 1)]


def test_loyal_reviewers(tables):
    loyal = reports.top_5_loyal_reviewers_by_category(*tables)
    got = rows(loyal, "reviewerID", "reviewerName", "brand", "main_cat", "count")
    assert got == as_multiset(
        [
            ("U1", "Sam", "Amazon", AD, 2), ("U1", "S.", "Amazon", AD, 2),
            ("U2", "Kit", "Amazon", AD, 2), ("U2", "Kit", "Acme", EL, 2),
            ("U3", None, "Acme\n", EL, 1),
        ]
    )


def test_most_spent(tables):
    got = rows(reports.top_10_most_spent_reviewers(*tables), "reviewerID", "reviewerName", "expenditure")
    assert got == as_multiset([("U2", "Kit", 220.0), ("U1", "Sam", 90.0), ("U1", "S.", 90.0), ("U3", None, None)])
    one = rows(reports.top_10_most_spent_reviewers(*tables, one_name=True), "reviewerID", "reviewerName", "expenditure")
    assert one == as_multiset([("U2", "Kit", 220.0), ("U1", "S.", 90.0), ("U3", None, None)])


def test_cut_off_with_smaller_k(tables):
    got = rows(reports.top_10_most_spent_reviewers(*tables, k=1), "reviewerID", "expenditure")
    assert got == [("U2", 220.0)]
    got = rows(reports.top_5_reviewers_trend(tables[0], k=1), "reviewerID")
    assert set(got) == {("U1",)}


def test_sales(tables):
    got = reports.sales_per_category_year_month(*tables).collect()
    assert [tuple(r) for r in got] == [
        (AD, 2017, 1, 90.0), (AD, 2018, 2, 200.0), (EL, 2018, 2, 20.0), (EL, 2018, 3, None)
    ]


def test_rating_leaders(tables):
    good = reports.top_5_brand_with_5_4_rating(*tables).collect()
    assert [tuple(r) for r in good] == [(AD, "Amazon", 2)]
    poor = reports.top_5_brand_with_1_2_3_rating(*tables).collect()
    assert [tuple(r) for r in poor] == [(AD, "Amazon", 2), (EL, "Acme", 2)]
    per_cat = reports.top_5_brand_with_1_2_3_rating(*tables, per_category=True).collect()
    assert [tuple(r) for r in per_cat] == [(AD, "Amazon", 2), (EL, "Acme", 2)]


def test_helpful(tables):
    got = rows(reports.top_10_helpful_reviewers(tables[0]), "reviewerID", "reviewerName", "votes")
    assert got == as_multiset([("U2", "Kit", 7.0), ("U1", "Sam", 5.0), ("U1", "S.", 5.0), ("U3", None, None)])
    full = rows(reports.top_10_helpful_reviewers(tables[0], thousands=True, one_name=True), "reviewerID", "votes")
    assert full == as_multiset([("U1", 1205.0), ("U2", 7.0), ("U3", None)])


def _family(tables, family):
    return rows(extracts.extract_family(*tables, family), "summary")


def test_device_extracts(tables):
    assert _family(tables, "echo") == [("v1",), ("v2",)]
    assert _family(tables, "fire_tv_stick") == [("v2",)]
    assert _family(tables, "fire_tv") == [("v3",)]
    for family in ("fire_tablets", "security_cameras", "tap", "kindle"):
        assert _family(tables, family) == []


def test_families_in_one_pass(spark, tables):
    got = rows(extracts.extract_families(*tables, builtin_rules(spark)), "family", "summary")
    assert got == as_multiset([("echo", "v1"), ("echo", "v2"), ("fire_tv_stick", "v2"), ("fire_tv", "v3")])


def test_brand_extract(tables):
    got = rows(extracts.extract_brand(*tables, EL, "Acme"), "summary", "brand", "price")
    assert got == [("v4", "Acme", 10.0), ("v4", "Acme", 10.0)]
    assert rows(extracts.extract_brand(*tables, EL, "Acme\n"), "summary") == [("v5",)]


def test_year_cut(tables):
    got = rows(extracts.extract_years(tables[0]), "summary")
    assert got == [("v1",), ("v2",), ("v3",), ("v4",), ("v5",), ("v6",)]
