"""Cleaning of the raw catalogue and review log, and the enrichment join.

The cleaning functions are pure DataFrame transformations (one projection and
one filter each, so Catalyst fuses them into the scan's code-generated stage);
``revlens.plans.jobs`` wraps them with readers and writers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.cleaning import clean_category, parse_price, parse_review_date
from revlens.operators.joins import DEFAULT_ROWS_PER_TASK, skew_join
from revlens.sources.schemas import PRODUCT_ATTRIBUTES, PRODUCT_COLUMNS, REVIEW_COLUMNS

_RAW_PRODUCT_FIELDS = ["asin", "title", "brand", "main_cat", "price"]


def _cleaned_product_fields(raw: DataFrame, thousands: bool) -> DataFrame:
    return raw.select(
        "asin",
        "title",
        "brand",
        clean_category(F.col("main_cat")).alias("main_cat"),
        parse_price(F.col("price"), thousands=thousands).alias("price"),
    )


def _kept_product(main_cat, brand):
    """A record is kept when its cleaned category is not NULL and its brand is
    neither NULL nor ''. A blank or line-feed brand is kept as it is."""
    return main_cat.isNotNull() & brand.isNotNull() & (brand != "")


def clean_products(raw: DataFrame, thousands: bool = False) -> DataFrame:
    """Curated catalogue: one row per kept raw record, no de-duplication.

    Columns ``asin, title, brand, main_cat, price``; other raw fields are
    ignored. ``thousands`` reads ``$1,299.00`` as 1299.0 instead of NULL.
    """
    cleaned = _cleaned_product_fields(raw, thousands)
    return cleaned.where(_kept_product(F.col("main_cat"), F.col("brand"))).select(PRODUCT_COLUMNS)


def product_rejects(raw: DataFrame) -> DataFrame:
    """Raw records the catalogue clean drops, unchanged, with the reason.

    ``no_category`` when the cleaned category is NULL, else ``no_brand`` when
    the brand is NULL or ''. Together with :func:`clean_products` every raw
    record is accounted for exactly once.
    """
    cleaned_cat = clean_category(F.col("main_cat"))
    brand = F.col("brand")
    reason = (
        F.when(cleaned_cat.isNull(), F.lit("no_category"))
        .when(brand.isNull() | (brand == ""), F.lit("no_brand"))
    )
    return (
        raw.select(*_RAW_PRODUCT_FIELDS, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Curated reviews: one row per raw row, repeats and undated rows kept.

    ``reviewTime`` becomes a date (NULL when unreadable), ``reviewYear`` and
    ``reviewMonth`` are derived from it, ``style`` and ``image`` are dropped,
    everything else is copied unchanged.
    """
    date = parse_review_date(F.col("reviewTime"))
    return (
        raw.withColumn("reviewTime", date)
        .withColumn("reviewYear", F.year("reviewTime"))
        .withColumn("reviewMonth", F.month("reviewTime"))
        .select(REVIEW_COLUMNS)
    )


def clean_reviews_for_year(raw: DataFrame, year: int) -> DataFrame:
    """:func:`clean_reviews` restricted to one review year; undated rows drop."""
    return clean_reviews(raw).where(F.col("reviewYear") == F.lit(year))


def review_rejects(raw: DataFrame) -> DataFrame:
    """Raw reviews whose date cannot be read, with ``missing_date`` or ``bad_date``."""
    parsed = parse_review_date(F.col("reviewTime"))
    reason = F.when(F.col("reviewTime").isNull(), F.lit("missing_date")).otherwise(F.lit("bad_date"))
    return raw.where(parsed.isNull()).select(
        "asin", "reviewerID", "reviewTime", "unixReviewTime", reason.alias("reason")
    )


def usable_products(products: DataFrame) -> DataFrame:
    """Curated product records with a non-empty category (the report scope).

    An empty category is stored in the default partition and reads back as
    NULL, so both are excluded to give the same answer in memory and on disk.
    """
    return products.where(F.col("main_cat").isNotNull() & (F.col("main_cat") != ""))


def enrich(
    reviews: DataFrame,
    products: DataFrame,
    product_columns=PRODUCT_ATTRIBUTES,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Every review paired with every usable product record of its asin.

    Reviews of unknown products drop out and a product listed twice gives the
    review twice. This is the row-level join; reports that only need totals
    aggregate the reviews to their own grain first and join the much smaller
    result instead (see ``revlens.plans.reports``). The join splits products
    with very many reviews over several tasks.
    """
    dims = usable_products(products).select("asin", *product_columns)
    return skew_join(reviews, dims, "asin", "inner", rows_per_task=rows_per_task)


def enriched_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """All review columns plus ``title, brand, main_cat, price`` per pair."""
    return enrich(reviews, products).select(*REVIEW_COLUMNS, *PRODUCT_ATTRIBUTES)


# Reference SQL (DuckDB dialect) over the raw tables ``product_meta`` and
# ``review_log``: the curated tables and the enrichment join written as plain
# set logic, used by the tests to check the DataFrame plans. Query texts below
# and in the other plan modules start with this WITH clause.
CLEAN_TABLES_SQL = r"""
WITH clean_products_all AS (
  SELECT asin, title, brand,
         replace(CASE WHEN starts_with(cat1, 'alt') THEN substr(cat1, 6) ELSE cat1 END, '&amp;', '&') AS main_cat,
         CASE WHEN ptext IS NULL OR ptext = '' OR regexp_matches(ptext, '[A-Za-z]') THEN 0.0
              WHEN contains(ptext, '-') THEN round(CAST(CAST(
                  (try_cast(trim(split_part(ptext, '-', 1)) AS DOUBLE) + try_cast(trim(split_part(ptext, '-', 2)) AS DOUBLE)) / 2
                  AS VARCHAR) AS DECIMAL(38, 17)), 2)::DOUBLE
              ELSE try_cast(ptext AS DOUBLE) END AS price,
         price AS raw_price, main_cat AS raw_cat
  FROM (SELECT *,
               CASE WHEN starts_with(main_cat, '<img') THEN regexp_extract(main_cat, 'alt="[A-Za-z ]*', 0)
                    ELSE main_cat END AS cat1,
               replace(price, '$', '') AS ptext
        FROM product_meta)
),
clean_products AS (
  SELECT asin, title, brand, main_cat, price FROM clean_products_all
  WHERE main_cat IS NOT NULL AND brand IS NOT NULL AND brand <> ''
),
usable_products AS (
  SELECT * FROM clean_products WHERE main_cat IS NOT NULL AND main_cat <> ''
),
clean_reviews AS (
  SELECT asin, overall, reviewText, review_date AS reviewTime, reviewerID, reviewerName, summary,
         unixReviewTime, verified, vote,
         CAST(year(review_date) AS INTEGER) AS reviewYear, CAST(month(review_date) AS INTEGER) AS reviewMonth
  FROM (SELECT *, CASE WHEN regexp_full_match(reviewTime, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}')
                       THEN CAST(try_strptime(reviewTime, '%m %d, %Y') AS DATE) END AS review_date
        FROM review_log)
),
enriched AS (
  SELECT r.*, p.title, p.brand, p.main_cat, p.price
  FROM clean_reviews r JOIN usable_products p ON r.asin = p.asin
)
"""

CLEAN_PRODUCTS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_products"

CLEAN_PRODUCTS_THOUSANDS_SQL = (
    CLEAN_TABLES_SQL.replace("replace(price, '$', '') AS ptext", "replace(replace(price, '$', ''), ',', '') AS ptext")
    + "SELECT * FROM clean_products"
)

CLEAN_REVIEWS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_reviews"

CONSOLIDATED_REVIEWS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_reviews WHERE reviewYear IS NOT NULL"

DEDUPLICATED_REVIEWS_SQL = CLEAN_TABLES_SQL.replace(
    "FROM review_log)", "FROM (SELECT DISTINCT * FROM review_log))"
) + "SELECT * FROM clean_reviews"

CLEAN_REVIEWS_2016_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_reviews WHERE reviewYear = 2016"

ENRICHED_REVIEWS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM enriched"

PRODUCT_REJECTS_SQL = CLEAN_TABLES_SQL + """
SELECT asin, title, brand, raw_cat AS main_cat, raw_price AS price,
       CASE WHEN main_cat IS NULL THEN 'no_category' ELSE 'no_brand' END AS reason
FROM clean_products_all
WHERE main_cat IS NULL OR brand IS NULL OR brand = ''
"""

REVIEW_REJECTS_SQL = CLEAN_TABLES_SQL + """
SELECT l.asin, l.reviewerID, l.reviewTime, l.unixReviewTime,
       CASE WHEN l.reviewTime IS NULL THEN 'missing_date' ELSE 'bad_date' END AS reason
FROM review_log l
WHERE NOT coalesce(regexp_full_match(l.reviewTime, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}')
                   AND try_strptime(l.reviewTime, '%m %d, %Y') IS NOT NULL, false)
"""
