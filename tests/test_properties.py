"""Properties: totals add up, results do not depend on input partitioning,
and the price and category rules agree with a plain-Python statement of the
same rules on generated texts."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens import queries as q
from revlens.functions.cleaning import clean_category, parse_price
from revlens.plans import etl, reports
from revlens.sources.readers import SourceTables

from conftest import data_dir


def test_category_counts_add_up(spark, sf001):
    total = q.category_count(spark, sf001).agg(F.sum("count")).first()[0]
    assert total == q.enriched_reviews(spark, sf001).count()


def test_rating_histogram_adds_up(spark, sf001):
    total = q.rating_histogram(spark, sf001).agg(F.sum("count")).first()[0]
    assert total == q.enriched_reviews(spark, sf001).count()


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, parts):
    tables = SourceTables(spark, data_dir("odd"))
    reviews = etl.clean_reviews(tables.review_log())
    products = etl.clean_products(tables.product_meta())
    base = reports.top_5_loyal_reviewers_by_category(reviews, products).collect()
    shuffled = reports.top_5_loyal_reviewers_by_category(
        reviews.repartition(parts), products.repartition(parts)
    ).collect()
    assert [tuple(r) for r in base] == [tuple(r) for r in shuffled]
    base = reports.sales_per_category_year_month(reviews, products).collect()
    shuffled = reports.sales_per_category_year_month(reviews.repartition(parts), products.repartition(parts)).collect()
    assert [tuple(r) for r in base] == [tuple(r) for r in shuffled]


def _number(text):
    """Spark's text-to-double reading for the texts generated below."""
    text = text.strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text):
        return None
    return float(text)


def model_price(raw, thousands=False):
    if raw is None:
        return 0.0
    text = raw.replace("$", "")
    if thousands:
        text = text.replace(",", "")
    if text == "" or re.search(r"[A-Za-z]", text):
        return 0.0
    if "-" in text:
        parts = text.split("-")
        try:
            Decimal(parts[0].strip()), Decimal(parts[1].strip())
        except (InvalidOperation, IndexError):
            return None
        if not re.fullmatch(r"[+]?(\d+\.?\d*|\.\d+)", parts[0].strip()) or not re.fullmatch(
            r"[+]?(\d+\.?\d*|\.\d+)", parts[1].strip()
        ):
            return None
        # Added and halved in doubles, then rounded half-up in its shortest decimal form.
        mean = (float(parts[0]) + float(parts[1])) / 2
        return float(Decimal(repr(mean)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    return _number(text)


def model_category(raw):
    if raw is None:
        return None
    text = raw
    if text.startswith("<img"):
        m = re.search(r'alt="[A-Za-z ]*', text)
        text = m.group(0) if m else ""
    if text.startswith("alt"):
        text = text[5:]
    return text.replace("&amp;", "&")


PRICE_TEXT = st.one_of(
    st.none(),
    st.from_regex(r"\$?[0-9]{1,4}(\.[0-9]{1,2})?( ?- ?\$?[0-9]{0,4}(\.[0-9]{1,2})?)?", fullmatch=True),
    st.from_regex(r"\$?[0-9]{1,2},[0-9]{3}\.[0-9]{2}", fullmatch=True),
    st.text(alphabet="$0123456789.,- abc", max_size=12),
)

CATEGORY_TEXT = st.one_of(
    st.none(),
    st.from_regex(r'<img( src="x")? alt="[A-Za-z &;]{0,12}"/?>', fullmatch=True),
    st.from_regex(r"(alt)?[A-Za-z &;]{0,12}", fullmatch=True),
)


@settings(max_examples=150, deadline=None)
@given(st.lists(PRICE_TEXT, min_size=1, max_size=40))
def test_price_rule_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = df.select(parse_price(F.col("raw")), parse_price(F.col("raw"), thousands=True)).collect()
    for text, row in zip(texts, got):
        assert (row[0], row[1]) == (model_price(text), model_price(text, thousands=True)), text


@settings(max_examples=100, deadline=None)
@given(st.lists(CATEGORY_TEXT, min_size=1, max_size=40))
def test_category_rule_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = [r[0] for r in df.select(clean_category(F.col("raw"))).collect()]
    assert got == [model_category(t) for t in texts]
