"""Physical-plan properties: built-in expressions only, narrow scans,
per-group limits applied before the shuffle, one review scan for all device
families."""

from __future__ import annotations

import contextlib
import io

import pytest

from revlens import queries as q
from revlens.plans import etl, extracts
from revlens.sources.readers import SourceTables


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder(sf001):
    return sf001


def family_extracts(spark, folder):
    """The plan behind the written device extracts."""
    tables = SourceTables(spark, folder)
    reviews, products = etl.clean_reviews(tables.review_log()), etl.clean_products(tables.product_meta())
    return extracts.extract_families(reviews, products, tables.family_rules())


@pytest.mark.parametrize(
    "query",
    [q.category_count, q.top_5_brands_per_category, q.top_5_loyal_reviewers_by_category,
     q.top_10_most_spent_reviewers, q.review_quality_summary, family_extracts, q.enriched_reviews],
)
def test_no_python_in_plan(spark, folder, query):
    text = plan_text(query(spark, folder))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_review_scan_reads_only_needed_columns(spark, folder):
    text = plan_text(q.category_count(spark, folder))
    scans = [line for line in text.splitlines() if "ReadSchema" in line and "reviewTime" in line]
    assert scans and all("reviewText" not in line for line in scans)
    assert "PushedFilters: [IsNotNull(asin)]" in text


def test_per_group_limit_before_shuffle(spark, folder):
    text = plan_text(q.top_5_brands_per_category(spark, folder))
    assert "WindowGroupLimit" in text


def test_aggregation_before_join(spark, folder):
    text = plan_text(q.sales_per_category_year_month(spark, folder))
    assert "partial_count" in text and "partial_sum" in text


def _scans(text: str) -> list[tuple[str, str]]:
    """(location, read schema) of every scan node in a formatted plan."""
    lines = text.splitlines()
    out = []
    for i, line in enumerate(lines):
        if line.startswith("(") and "Scan parquet" in line:
            block = lines[i + 1:i + 10]
            location = next((b for b in block if b.startswith("Location")), "")
            schema = next((b for b in block if b.startswith("ReadSchema")), "")
            out.append((location, schema))
    return out


def test_one_review_scan_for_all_families(spark, folder):
    scans = [s for loc, s in _scans(plan_text(family_extracts(spark, folder))) if "review_log" in loc]
    # Review rows are read once for all families; the other review scans read
    # only the product key, to count rows per product and find hot products.
    full = [s for s in scans if "reviewText" in s]
    assert len(full) == 1
    assert all(s == "ReadSchema: struct<asin:string>" for s in scans if s not in full)
