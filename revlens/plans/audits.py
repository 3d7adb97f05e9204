"""Data-quality audits of the raw catalogue and review log.

Audits group first and evaluate the cleaning rule once per distinct raw value,
so the expensive expressions run on the (small) set of distinct texts. Whole-row
equality uses a SHA-256 fingerprint, so duplicate detection shuffles 32 bytes
per row and partial aggregation collapses even a huge group of copies inside
each scan task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.cleaning import (
    clean_category,
    parse_price,
    parse_review_date,
    read_vote,
    row_fingerprint,
)
from revlens.plans.etl import CLEAN_TABLES_SQL, clean_products, usable_products


def parsed_prices(product_meta: DataFrame) -> DataFrame:
    """Each distinct raw price text (NULL included), its parsed value and the
    number of raw records carrying it."""
    return (
        product_meta.groupBy(F.col("price").alias("raw_price"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select("raw_price", parse_price(F.col("raw_price")).alias("price"), "records")
    )


def parsed_review_dates(review_log: DataFrame) -> DataFrame:
    """Each distinct raw review date text (NULL included), its parsed date and
    the number of raw rows carrying it."""
    return (
        review_log.groupBy(F.col("reviewTime").alias("raw_time"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_time", parse_review_date(F.col("raw_time")).alias("reviewTime"), "rows")
    )


def clean_categories(product_meta: DataFrame) -> DataFrame:
    """Each distinct raw category (NULL included), its cleaned value and the
    number of raw records carrying it."""
    return (
        product_meta.groupBy(F.col("main_cat").alias("raw_cat"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select("raw_cat", clean_category(F.col("raw_cat")).alias("main_cat"), "records")
    )


def duplicate_product_keys(product_meta: DataFrame) -> DataFrame:
    """Product keys delivered more than once: number of records and of distinct
    ``(title, brand, main_cat, price)`` raw tuples (NULL equal to NULL)."""
    variants = product_meta.groupBy("asin", "title", "brand", "main_cat", "price").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        variants.groupBy("asin")
        .agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("records") >= 2)
    )


def duplicate_reviews(review_log: DataFrame) -> DataFrame:
    """Raw review rows delivered two or more times, identical in every field.

    One row per distinct repeated row with its ``asin``, ``reviewerID``,
    ``unixReviewTime`` and number of ``copies``.
    """
    fp = row_fingerprint(*review_log.columns)
    return (
        review_log.groupBy("asin", "reviewerID", "unixReviewTime", fp.alias("fp"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("asin", "reviewerID", "unixReviewTime", "copies")
    )


def reviewer_name_variants(review_log: DataFrame) -> DataFrame:
    """Reviewers with two or more distinct non-NULL display names.

    ``name_list`` is sorted by code point (Spark compares strings by their
    UTF-8 bytes, which orders them by code point).
    """
    pairs = review_log.where(F.col("reviewerName").isNotNull()).groupBy("reviewerID", "reviewerName").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        pairs.groupBy("reviewerID")
        .agg(
            F.count(F.lit(1)).alias("names"),
            F.sort_array(F.collect_list("reviewerName")).alias("name_list"),
        )
        .where(F.col("names") >= 2)
    )


def orphan_reviews(review_log: DataFrame, product_meta: DataFrame) -> DataFrame:
    """Reviewed asins with no usable catalogue record, with their row counts.

    Reviews are counted per asin before the anti-join, so a hot product is one
    row by the time it is compared with the catalogue.
    """
    per_asin = review_log.groupBy("asin").agg(F.count(F.lit(1)).alias("reviews"))
    known = usable_products(clean_products(product_meta)).select("asin")
    return per_asin.join(known, "asin", "left_anti")


def review_quality_summary(review_log: DataFrame, product_meta: DataFrame) -> DataFrame:
    """One-row quality summary of the raw review log.

    ``rows``; ``undated`` (date unreadable); ``unread_votes`` (a vote that is
    not a plain number); ``orphan_rows`` (no usable catalogue record);
    ``repeated_rows`` (rows minus distinct rows, all fields compared);
    ``empty_text`` (review text NULL or only white space).

    Plan: rows are grouped by (asin, fingerprint), then by asin, and only the
    per-asin totals meet the catalogue, so no step holds a hot product or a
    large group of copies in one task.
    """
    flags = review_log.select(
        "asin",
        row_fingerprint(*review_log.columns).alias("fp"),
        parse_review_date(F.col("reviewTime")).isNull().cast("long").alias("undated"),
        (F.col("vote").isNotNull() & read_vote(F.col("vote")).isNull()).cast("long").alias("unread"),
        (F.col("reviewText").isNull() | F.col("reviewText").rlike(r"^\s*$")).cast("long").alias("empty"),
    )
    per_row = flags.groupBy("asin", "fp").agg(
        F.count(F.lit(1)).alias("c"),
        F.max("undated").alias("undated"),
        F.max("unread").alias("unread"),
        F.max("empty").alias("empty"),
    )
    per_asin = per_row.groupBy("asin").agg(
        F.sum("c").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("undated") * F.col("c")).alias("undated"),
        F.sum(F.col("unread") * F.col("c")).alias("unread"),
        F.sum(F.col("empty") * F.col("c")).alias("empty"),
    )
    known = usable_products(clean_products(product_meta)).select("asin").distinct().withColumn("known", F.lit(True))
    joined = per_asin.join(known, "asin", "left")

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return joined.agg(
        total(F.col("rows")).alias("rows"),
        total(F.col("undated")).alias("undated"),
        total(F.col("unread")).alias("unread_votes"),
        total(F.when(F.col("known").isNull(), F.col("rows"))).alias("orphan_rows"),
        total(F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        total(F.col("empty")).alias("empty_text"),
    )


# Reference SQL (DuckDB dialect) for the audits, used by the tests.

PARSED_PRICES_SQL = CLEAN_TABLES_SQL + """
SELECT raw_price, any_value(price) AS price, count(*) AS records FROM clean_products_all GROUP BY raw_price
"""

PARSED_REVIEW_DATES_SQL = """
SELECT reviewTime AS raw_time,
       any_value(CASE WHEN regexp_full_match(reviewTime, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}')
                      THEN CAST(try_strptime(reviewTime, '%m %d, %Y') AS DATE) END) AS reviewTime,
       count(*) AS rows
FROM review_log GROUP BY reviewTime
"""

CLEAN_CATEGORIES_SQL = CLEAN_TABLES_SQL + """
SELECT raw_cat, any_value(main_cat) AS main_cat, count(*) AS records FROM clean_products_all GROUP BY raw_cat
"""

DUPLICATE_PRODUCT_KEYS_SQL = """
SELECT asin, sum(n)::BIGINT AS records, count(*) AS variants
FROM (SELECT asin, title, brand, main_cat, price, count(*) AS n FROM product_meta GROUP BY ALL)
GROUP BY asin HAVING sum(n) >= 2
"""

DUPLICATE_REVIEWS_SQL = """
SELECT asin, reviewerID, unixReviewTime, count(*) AS copies
FROM review_log
GROUP BY asin, overall, reviewText, reviewTime, reviewerID, reviewerName, summary, unixReviewTime, verified,
         vote, style, image
HAVING count(*) >= 2
"""

REVIEWER_NAME_VARIANTS_SQL = """
SELECT reviewerID, count(*) AS names, list_sort(list(reviewerName)) AS name_list
FROM (SELECT DISTINCT reviewerID, reviewerName FROM review_log WHERE reviewerName IS NOT NULL)
GROUP BY reviewerID HAVING count(*) >= 2
"""

ORPHAN_REVIEWS_SQL = CLEAN_TABLES_SQL + """
SELECT asin, count(*) AS reviews FROM review_log
WHERE asin NOT IN (SELECT asin FROM usable_products WHERE asin IS NOT NULL)
GROUP BY asin
"""

REVIEW_QUALITY_SUMMARY_SQL = CLEAN_TABLES_SQL + """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(reviewTime, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}')
                                           AND try_strptime(reviewTime, '%m %d, %Y') IS NOT NULL, false)) AS undated,
       count(*) FILTER (WHERE vote IS NOT NULL AND try_cast(vote AS DOUBLE) IS NULL) AS unread_votes,
       count(*) FILTER (WHERE asin NOT IN (SELECT asin FROM usable_products WHERE asin IS NOT NULL)) AS orphan_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM review_log)) AS repeated_rows,
       count(*) FILTER (WHERE reviewText IS NULL OR regexp_full_match(reviewText, '\\s*')) AS empty_text
FROM review_log
"""
