"""Review extracts for downstream sentiment analysis.

Device extracts: the reviews of every device family, tagged by the rule table
(see ``revlens.operators.families``). All families come out of one scan of the
reviews and one join with the (small) family membership table; a review of a
product in several families appears once per family.

Brand extracts: all reviews, with product columns, of one category and brand,
or of every (category, brand) pair with enough reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.families import builtin_rules, family_members
from revlens.operators.joins import DEFAULT_ROWS_PER_TASK, broadcast_if_small, join_few
from revlens.plans.etl import CLEAN_TABLES_SQL, usable_products
from revlens.sources.schemas import PRODUCT_ATTRIBUTES, REVIEW_COLUMNS

# Review years of the sentiment-analysis input.
SENTIMENT_YEARS = (2017, 2018)


def extract_families(
    reviews: DataFrame,
    products: DataFrame,
    rules: DataFrame,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Reviews of every family of ``rules``: review columns plus ``family``.

    Each review appears once per matching record of its product (identical
    records once in families with exclude terms) and once per family.
    """
    members = family_members(products, rules)
    joined = join_few(reviews, members, "asin", rows_per_task)
    return joined.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        *REVIEW_COLUMNS, "family"
    )


def extract_family(reviews: DataFrame, products: DataFrame, family: str) -> DataFrame:
    """Reviews of one built-in device family, review columns only."""
    rules = builtin_rules(reviews.sparkSession, [family])
    return extract_families(reviews, products, rules).select(*REVIEW_COLUMNS)


def extract_years(extract: DataFrame, first: int = SENTIMENT_YEARS[0], last: int = SENTIMENT_YEARS[1]) -> DataFrame:
    """Rows of an extract reviewed in ``first``..``last``; undated rows drop."""
    return extract.where(F.col("reviewYear").between(first, last))


def sentiment_input_extracts(reviews: DataFrame, products: DataFrame, rules: DataFrame) -> DataFrame:
    """All family extracts cut to the sentiment years, with ``family``."""
    return extract_years(extract_families(reviews, products, rules))


def family_review_trend(reviews: DataFrame, products: DataFrame, rules: DataFrame) -> DataFrame:
    """Monthly reviews, mean rating and verified reviews per device family.

    Equal to aggregating :func:`extract_families`, but reviews are first
    aggregated per product and month, so no review row is ever joined.
    """
    per_month = reviews.groupBy("asin", "reviewYear", "reviewMonth").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("overall").cast("decimal(28,6)")).alias("rating_sum"),
        F.count("overall").alias("rated"),
        F.count_if(F.col("verified")).alias("verified"),
    )
    members = family_members(products, rules)
    joined = per_month.join(members, "asin")
    w = F.col("copies")
    return joined.groupBy("family", "reviewYear", "reviewMonth").agg(
        F.sum(F.col("n") * w).alias("reviews"),
        (F.sum(F.col("rating_sum") * w).cast("double") / F.sum(F.col("rated") * w)).alias("mean_rating"),
        F.sum(F.col("verified") * w).alias("verified_reviews"),
    )


def extract_brand(
    reviews: DataFrame,
    products: DataFrame,
    category: str,
    brand: str,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """All reviews of the products of one category and brand (exact, case- and
    blank-sensitive match), with the product's title, brand, category and
    price. A product listed twice gives its reviews twice."""
    if category is None or brand is None:
        raise ValueError("category and brand are required")
    scoped = products.where((F.col("main_cat") == F.lit(category)) & (F.col("brand") == F.lit(brand)))
    dims = scoped.select("asin", *PRODUCT_ATTRIBUTES)
    return join_few(reviews, dims, "asin", rows_per_task).select(
        *REVIEW_COLUMNS, *PRODUCT_ATTRIBUTES
    )


def qualifying_brands(reviews: DataFrame, products: DataFrame, min_reviews: int) -> DataFrame:
    """``(main_cat, brand)`` pairs with at least ``min_reviews`` review-product
    pairs; reviews are counted per product before the join."""
    per_asin = reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_asin.join(usable_products(products).select("asin", "main_cat", "brand"), "asin")
        .groupBy("main_cat", "brand")
        .agg(F.sum("n").alias("pairs"))
        .where(F.col("pairs") >= min_reviews)
        .select("main_cat", "brand")
    )


def extract_brands_batch(
    reviews: DataFrame,
    products: DataFrame,
    min_reviews: int = 1000,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """The brand extract of every qualifying (category, brand) pair, in one
    pass: the union of :func:`extract_brand` over the pairs."""
    pairs = broadcast_if_small(qualifying_brands(reviews, products, min_reviews))
    records = usable_products(products).join(pairs, ["main_cat", "brand"], "left_semi")
    dims = records.select("asin", *PRODUCT_ATTRIBUTES)
    return join_few(reviews, dims, "asin", rows_per_task).select(
        *REVIEW_COLUMNS, *PRODUCT_ATTRIBUTES
    )


# Reference SQL (DuckDB dialect), used by the tests. The device families are
# the built-in ones; the rule table gives the same families.

_DEVICE_SCOPE_SQL = "main_cat = 'Amazon Devices' AND brand = 'Amazon'"

_FAMILY_TITLE_SQL = {
    "echo": "contains(title, 'Echo')",
    "fire_tv_stick": "contains(title, 'Fire TV Stick')",
    "fire_tv": "contains(title, 'Fire TV') AND NOT contains(title, 'Fire TV Stick')",
    "fire_tablets": "contains(title, 'Fire HD') OR contains(title, 'Fire Tablet')",
    "security_cameras": "contains(title, 'Security')",
    "tap": "contains(title, 'Amazon Tap')",
    "kindle": "contains(title, 'E-reader') OR contains(title, 'E Ink Display') "
    "OR contains(title, 'Wireless Reading Device') OR contains(title, 'Kindle Voyage') "
    "OR contains(title, 'Kindle Paperwhite') OR contains(title, 'Kindle Oasis')",
}

_REVIEW_COLS_SQL = ", ".join(f"r.{c}" for c in REVIEW_COLUMNS)


def _family_records_sql(family: str) -> str:
    distinct = "DISTINCT " if family == "fire_tv" else ""
    return (
        f"SELECT {distinct}asin, title, brand, main_cat, price FROM clean_products "
        f"WHERE {_DEVICE_SCOPE_SQL} AND ({_FAMILY_TITLE_SQL[family]})"
    )


def _family_sql(family: str, with_family: bool = False) -> str:
    fam = f", '{family}' AS family" if with_family else ""
    records = _family_records_sql(family)
    return f"SELECT {_REVIEW_COLS_SQL}{fam} FROM clean_reviews r JOIN ({records}) p ON r.asin = p.asin"


EXTRACT_FAMILY_SQL = {family: CLEAN_TABLES_SQL + _family_sql(family) for family in _FAMILY_TITLE_SQL}

EXTRACT_FAMILIES_SQL = CLEAN_TABLES_SQL + "\nUNION ALL\n".join(
    _family_sql(family, True) for family in _FAMILY_TITLE_SQL
)

EXTRACT_YEARS_SQL = CLEAN_TABLES_SQL + f"SELECT * FROM ({_family_sql('echo')}) WHERE reviewYear BETWEEN 2017 AND 2018"

SENTIMENT_INPUT_EXTRACTS_SQL = CLEAN_TABLES_SQL + (
    "SELECT * FROM (" + "\nUNION ALL\n".join(_family_sql(f, True) for f in _FAMILY_TITLE_SQL) + ") "
    "WHERE reviewYear BETWEEN 2017 AND 2018"
)

FAMILY_REVIEW_TREND_SQL = CLEAN_TABLES_SQL + (
    "SELECT family, reviewYear, reviewMonth, count(*) AS reviews, "
    "CAST(sum(CAST(overall AS DECIMAL(28, 6))) AS DOUBLE) / count(overall) AS mean_rating, "
    "count(*) FILTER (WHERE verified) AS verified_reviews FROM ("
    + "\nUNION ALL\n".join(_family_sql(f, True) for f in _FAMILY_TITLE_SQL)
    + ") GROUP BY ALL"
)

_PRODUCT_COLS_SQL = "p.title, p.brand, p.main_cat, p.price"

EXTRACT_BRAND_SQL = CLEAN_TABLES_SQL + (
    f"SELECT {_REVIEW_COLS_SQL}, {_PRODUCT_COLS_SQL} FROM clean_reviews r "
    "JOIN clean_products p ON r.asin = p.asin WHERE p.main_cat = 'Electronics' AND p.brand = 'Amazon'"
)

EXTRACT_BRANDS_BATCH_SQL = CLEAN_TABLES_SQL + (
    ", pairs AS (SELECT main_cat, brand FROM enriched GROUP BY ALL HAVING count(*) >= 1000) "
    f"SELECT {_REVIEW_COLS_SQL}, {_PRODUCT_COLS_SQL} FROM clean_reviews r "
    "JOIN usable_products p ON r.asin = p.asin JOIN pairs q ON p.main_cat = q.main_cat AND p.brand = q.brand"
)
