"""The review reports.

Every report takes the curated ``reviews`` and ``products`` DataFrames.

Plan shape: where the report's grain is coarse (per product and month, per
product and rating), reviews are first aggregated to it; Spark does that with
partial aggregation inside each scan task, so a product with millions of
reviews leaves each task as one row per group, and only the much smaller
result is joined to the product records and aggregated again. Reviewer-level
reports join the narrow (reviewer, product) rows directly through the salted
join, because that grain would not shrink the data. Price sums are
exact (decimal) and converted to double at the end, so totals and rankings do
not depend on the order in which partial sums meet.

Reviewer names are looked up only for the winners of a ranking: the names of
all reviewers are never de-duplicated as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.cleaning import read_vote, strip_line_feeds
from revlens.operators.joins import BROADCAST_MAX_ROWS, DEFAULT_ROWS_PER_TASK, cache_and_count, skew_join
from revlens.operators.ranking import top_k, top_k_per_group
from revlens.plans.etl import CLEAN_TABLES_SQL, usable_products

# Exact decimal used to add up prices and votes.
MONEY = "decimal(28,6)"


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def _dims(products: DataFrame, *cols: str) -> DataFrame:
    return usable_products(products).select("asin", *cols)


def _join_dims(facts: DataFrame, products: DataFrame, *cols: str, skewed: bool = False,
               rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Attach product columns to pre-aggregated facts keyed by ``asin``.

    ``skewed`` marks facts that can still hold very many rows per product
    (reviewer-level grain); they go through the salted join.
    """
    dims = _dims(products, *cols)
    if skewed:
        return skew_join(facts, dims, "asin", "inner", rows_per_task=rows_per_task)
    return facts.join(dims, "asin")


def _exact_sum(c: Column) -> Column:
    return F.sum(c).cast("double")


def reviewer_names(reviews: DataFrame) -> DataFrame:
    """Distinct ``(reviewerID, reviewerName)`` pairs, NULL names included."""
    return reviews.select("reviewerID", "reviewerName").distinct()


def _names_of(reviews: DataFrame, winners: DataFrame, small: bool = True) -> DataFrame:
    """Name pairs of the winners only: filter reviews to the winners first.

    ``small`` says the winner list is bounded (top k, or counted and found
    small), so it is broadcast and the review rows are never shuffled for the
    lookup; otherwise Spark plans an ordinary semi join."""
    ids = winners.select("reviewerID").distinct()
    return (
        reviews.select("reviewerID", "reviewerName")
        .join(F.broadcast(ids) if small else ids, "reviewerID", "left_semi")
        .distinct()
    )


def _one_name_of(reviews: DataFrame, winners: DataFrame) -> DataFrame:
    """Smallest non-NULL name per winner (code-point order), NULL if none."""
    ids = winners.select("reviewerID").distinct()
    return (
        reviews.select("reviewerID", "reviewerName")
        .join(F.broadcast(ids), "reviewerID", "left_semi")
        .groupBy("reviewerID")
        .agg(F.min("reviewerName").alias("reviewerName"))
    )


# ---------------------------------------------------------------- volume


def category_count(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Enriched reviews per ``(main_cat, reviewYear, reviewMonth)``; undated
    reviews form the NULL month. Rows in no set order."""
    facts = reviews.groupBy("asin", "reviewYear", "reviewMonth").agg(F.count(F.lit(1)).alias("n"))
    return (
        _join_dims(facts, products, "main_cat")
        .groupBy("main_cat", "reviewYear", "reviewMonth")
        .agg(F.sum("n").alias("count"))
    )


def top_5_reviewers_trend(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Monthly counts of the ``k`` most active reviewers of all time.

    Winners: most rows over all reviews (undated, repeated and unknown-product
    rows included), ties by reviewerID. One row per winner, active month and
    name of the winner; no rows for idle months.
    """
    monthly = reviews.groupBy("reviewerID", "reviewYear", "reviewMonth").agg(
        F.count(F.lit(1)).alias("count")
    )
    totals = monthly.groupBy("reviewerID").agg(F.sum("count").alias("total"))
    winners = top_k(totals, [_desc("total"), _asc("reviewerID")], k).select("reviewerID")
    names = _names_of(reviews, winners)
    return (
        monthly.join(F.broadcast(winners), "reviewerID")
        .join(names, "reviewerID")
        .select("reviewerID", "reviewYear", "reviewMonth", "count", "reviewerName")
    )


# ---------------------------------------------------------------- brands


def _brand_counts(reviews: DataFrame, products: DataFrame, rating_filter: Column | None = None) -> DataFrame:
    scoped = reviews if rating_filter is None else reviews.where(rating_filter)
    facts = scoped.groupBy("asin").agg(F.count(F.lit(1)).alias("n"))
    return (
        _join_dims(facts, products, "main_cat", "brand")
        .groupBy("main_cat", "brand")
        .agg(F.sum("n").alias("count"))
    )


def top_5_brands_per_category(reviews: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most reviewed brands of each category.

    Brands are ranked as stored (ties by brand); line feeds are removed from
    the brand only afterwards, so two rows may show the same brand.
    Presentation order: category, then count descending.
    """
    counts = _brand_counts(reviews, products)
    best = top_k_per_group(counts, ["main_cat"], [_desc("count"), _asc("brand")], k)
    return (
        best.orderBy(_asc("main_cat"), _desc("count"), _asc("brand"))
        .select("main_cat", strip_line_feeds(F.col("brand")).alias("brand"), "count")
    )


def _good_rating() -> Column:
    return F.col("overall") >= 4


def _poor_rating() -> Column:
    return F.col("overall") <= 3


def _rating_leaders(reviews, products, rating_filter, per_category: bool, k: int) -> DataFrame:
    counts = _brand_counts(reviews, products, rating_filter)
    if per_category:
        best = top_k_per_group(counts, ["main_cat"], [_desc("count"), _asc("brand")], k)
        return best.orderBy(_asc("main_cat"), _desc("count"), _asc("brand")).select(
            "main_cat", "brand", "count"
        )
    return top_k(counts, [_desc("count"), _asc("main_cat"), _asc("brand")], k).select(
        "main_cat", "brand", "count"
    )


def top_5_brand_with_5_4_rating(reviews, products, per_category: bool = False, k: int = 5) -> DataFrame:
    """(category, brand) pairs with the most ratings of 4 or 5.

    By default the ``k`` best pairs over all categories together (ties by
    category, then brand); with ``per_category`` the ``k`` best brands of every
    category. Count descending.
    """
    return _rating_leaders(reviews, products, _good_rating(), per_category, k)


def top_5_brand_with_1_2_3_rating(reviews, products, per_category: bool = False, k: int = 5) -> DataFrame:
    """As :func:`top_5_brand_with_5_4_rating` for ratings of 3 or less
    (3.5 and NULL count in neither)."""
    return _rating_leaders(reviews, products, _poor_rating(), per_category, k)


# ---------------------------------------------------------------- reviewers


def top_5_loyal_reviewers_by_category(
    reviews: DataFrame, products: DataFrame, k: int = 5, rows_per_task: int = DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """Per category, the ``k`` largest (reviewer, brand) review counts.

    One reviewer may hold several places; ties by reviewerID then brand. Each
    winner gets one row per name the reviewer used. Category, then count
    descending.
    """
    # A reviewer rarely reviews one product twice, so aggregating to
    # (reviewer, product) first would shuffle almost every row for nothing:
    # the narrow rows meet the product records directly (salted join) and
    # the aggregation after the join combines them map-side.
    pairs = reviews.select("reviewerID", "asin")
    counts = (
        _join_dims(pairs, products, "brand", "main_cat", skewed=True, rows_per_task=rows_per_task)
        .groupBy("reviewerID", "brand", "main_cat")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = top_k_per_group(counts, ["main_cat"], [_desc("count"), _asc("reviewerID"), _asc("brand")], k)
    # k winners per category: the list grows with the number of categories, so
    # it is computed once, cached and counted before the name lookup is planned.
    best, winners = cache_and_count(ranked)
    names = _names_of(reviews, best, small=winners <= BROADCAST_MAX_ROWS)
    return (
        best.join(names, "reviewerID")
        .orderBy(_asc("main_cat"), _desc("count"), _asc("reviewerID"), _asc("brand"), _asc("reviewerName"))
        .select("reviewerID", "reviewerName", "brand", "main_cat", "count")
    )


def top_10_most_spent_reviewers(
    reviews: DataFrame,
    products: DataFrame,
    one_name: bool = False,
    k: int = 10,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """The ``k`` reviewers whose reviewed products add up to the most list price.

    One unit per enriched review; NULL prices are skipped and a reviewer with
    only NULL prices has NULL expenditure (ranked last). Ties by reviewerID.
    Each winner gets one row per name, or with ``one_name`` exactly one row
    carrying its smallest non-NULL name.
    """
    # As for loyalty: the (reviewer, product) grain hardly shrinks the data,
    # so the narrow rows are joined directly and summed after the join.
    pairs = reviews.select("reviewerID", "asin")
    spend = (
        _join_dims(pairs, products, "price", skewed=True, rows_per_task=rows_per_task)
        .groupBy("reviewerID")
        .agg(_exact_sum(F.col("price").cast(MONEY)).alias("expenditure"))
    )
    winners = top_k(spend, [_desc("expenditure"), _asc("reviewerID")], k)
    if one_name:
        return (
            winners.join(_one_name_of(reviews, winners), "reviewerID", "left")
            .select("reviewerID", "reviewerName", "expenditure")
        )
    return winners.join(_names_of(reviews, winners), "reviewerID").select(
        "reviewerID", "reviewerName", "expenditure"
    )


def top_10_helpful_reviewers(
    reviews: DataFrame, thousands: bool = False, one_name: bool = False, k: int = 10
) -> DataFrame:
    """The ``k`` reviewers whose reviews received the most helpful votes.

    Votes are summed over all reviews. A vote that is not a plain number
    (``1,204``) is skipped unless ``thousands`` reads it at full value; a
    reviewer with no readable vote has NULL (ranked last). Ties by reviewerID.
    """
    votes = reviews.groupBy("reviewerID").agg(
        F.sum(read_vote(F.col("vote"), thousands=thousands)).alias("votes")
    )
    winners = top_k(votes, [_desc("votes"), _asc("reviewerID")], k)
    if one_name:
        return (
            winners.join(_one_name_of(reviews, winners), "reviewerID", "left")
            .select("reviewerID", "reviewerName", "votes")
        )
    return winners.join(_names_of(reviews, winners), "reviewerID").select(
        "reviewerID", "reviewerName", "votes"
    )


# ---------------------------------------------------------------- sales


def sales_per_category_year_month(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Summed list price of reviewed products per category and month.

    NULL prices are skipped; a group with only NULL prices has NULL sales.
    Presentation order: year, month, category.
    """
    facts = reviews.groupBy("asin", "reviewYear", "reviewMonth").agg(F.count(F.lit(1)).alias("n"))
    return (
        _join_dims(facts, products, "main_cat", "price")
        .groupBy("main_cat", "reviewYear", "reviewMonth")
        .agg(_exact_sum(F.col("price").cast(MONEY) * F.col("n")).alias("sales"))
        .orderBy("reviewYear", "reviewMonth", "main_cat")
    )


REPORTS = (
    "category_count",
    "top_5_reviewers_trend",
    "top_5_brands_per_category",
    "top_5_loyal_reviewers_by_category",
    "top_10_most_spent_reviewers",
    "sales_per_category_year_month",
    "top_5_brand_with_5_4_rating",
    "top_5_brand_with_1_2_3_rating",
    "top_10_helpful_reviewers",
)


def all_reports(reviews: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """The nine reports, by name, from one pair of curated inputs."""
    return {
        "category_count": category_count(reviews, products),
        "top_5_reviewers_trend": top_5_reviewers_trend(reviews),
        "top_5_brands_per_category": top_5_brands_per_category(reviews, products),
        "top_5_loyal_reviewers_by_category": top_5_loyal_reviewers_by_category(reviews, products),
        "top_10_most_spent_reviewers": top_10_most_spent_reviewers(reviews, products),
        "sales_per_category_year_month": sales_per_category_year_month(reviews, products),
        "top_5_brand_with_5_4_rating": top_5_brand_with_5_4_rating(reviews, products),
        "top_5_brand_with_1_2_3_rating": top_5_brand_with_1_2_3_rating(reviews, products),
        "top_10_helpful_reviewers": top_10_helpful_reviewers(reviews),
    }


def report_order(name: str) -> list[Column] | None:
    """Presentation order of a published report file (None: no set order)."""
    orders = {
        "top_5_brands_per_category": [_asc("main_cat"), _desc("count")],
        "top_5_loyal_reviewers_by_category": [_asc("main_cat"), _desc("count")],
        "sales_per_category_year_month": [F.col("reviewYear"), F.col("reviewMonth"), F.col("main_cat")],
        "top_5_brand_with_5_4_rating": [_desc("count")],
        "top_5_brand_with_1_2_3_rating": [_desc("count")],
    }
    return orders.get(name)


# Reference SQL (DuckDB dialect) for each report, used by the tests.
CATEGORY_COUNT_SQL = CLEAN_TABLES_SQL + """
SELECT main_cat, reviewYear, reviewMonth, count(*) AS count
FROM enriched GROUP BY ALL
"""

_NAMES_SQL = "SELECT DISTINCT reviewerID, reviewerName FROM clean_reviews"

TOP_5_REVIEWERS_TREND_SQL = CLEAN_TABLES_SQL + f"""
, winners AS (
  SELECT reviewerID FROM clean_reviews GROUP BY reviewerID
  ORDER BY count(*) DESC, reviewerID ASC NULLS LAST LIMIT 5
), monthly AS (
  SELECT reviewerID, reviewYear, reviewMonth, count(*) AS count FROM clean_reviews GROUP BY ALL
)
SELECT m.reviewerID, m.reviewYear, m.reviewMonth, m.count, n.reviewerName
FROM monthly m JOIN winners w ON m.reviewerID = w.reviewerID JOIN ({_NAMES_SQL}) n ON n.reviewerID = m.reviewerID
"""

_BRAND_COUNTS = "SELECT main_cat, brand, count(*) AS count FROM enriched {where} GROUP BY ALL"

TOP_5_BRANDS_PER_CATEGORY_SQL = CLEAN_TABLES_SQL + f"""
SELECT main_cat, replace(brand, chr(10), '') AS brand, count FROM (
  SELECT *, row_number() OVER (PARTITION BY main_cat ORDER BY count DESC, brand ASC) AS rn
  FROM ({_BRAND_COUNTS.format(where='')})
) WHERE rn <= 5
ORDER BY main_cat, count DESC, brand
"""


def _rating_sql(where: str, per_category: bool) -> str:
    counts = _BRAND_COUNTS.format(where=where)
    if per_category:
        return CLEAN_TABLES_SQL + f"""
SELECT main_cat, brand, count FROM (
  SELECT *, row_number() OVER (PARTITION BY main_cat ORDER BY count DESC, brand ASC) AS rn FROM ({counts})
) WHERE rn <= 5 ORDER BY main_cat, count DESC, brand
"""
    return CLEAN_TABLES_SQL + f"""
SELECT main_cat, brand, count FROM ({counts}) ORDER BY count DESC, main_cat, brand LIMIT 5
"""


TOP_5_BRAND_WITH_5_4_RATING_SQL = _rating_sql("WHERE overall >= 4", False)
TOP_5_BRAND_WITH_1_2_3_RATING_SQL = _rating_sql("WHERE overall <= 3", False)
TOP_5_BRAND_WITH_5_4_RATING_PER_CATEGORY_SQL = _rating_sql("WHERE overall >= 4", True)
TOP_5_BRAND_WITH_1_2_3_RATING_PER_CATEGORY_SQL = _rating_sql("WHERE overall <= 3", True)

TOP_5_LOYAL_REVIEWERS_BY_CATEGORY_SQL = CLEAN_TABLES_SQL + f"""
, best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY main_cat ORDER BY count DESC, reviewerID, brand) AS rn
    FROM (SELECT reviewerID, brand, main_cat, count(*) AS count FROM enriched GROUP BY ALL)
  ) WHERE rn <= 5
)
SELECT b.reviewerID, n.reviewerName, b.brand, b.main_cat, b.count
FROM best b JOIN ({_NAMES_SQL}) n ON n.reviewerID = b.reviewerID
ORDER BY b.main_cat, b.count DESC, b.reviewerID, b.brand, n.reviewerName
"""


def _spent_sql(one_name: bool) -> str:
    winners = """
  SELECT reviewerID, CAST(sum(CAST(price AS DECIMAL(28, 6))) AS DOUBLE) AS expenditure
  FROM enriched GROUP BY reviewerID
  ORDER BY expenditure DESC NULLS LAST, reviewerID ASC NULLS LAST LIMIT 10"""
    if one_name:
        return CLEAN_TABLES_SQL + f"""
, winners AS ({winners})
SELECT w.reviewerID, (SELECT min(reviewerName) FROM clean_reviews r WHERE r.reviewerID = w.reviewerID) AS reviewerName,
       w.expenditure
FROM winners w
"""
    return CLEAN_TABLES_SQL + f"""
, winners AS ({winners})
SELECT w.reviewerID, n.reviewerName, w.expenditure FROM winners w JOIN ({_NAMES_SQL}) n ON n.reviewerID = w.reviewerID
"""


TOP_10_MOST_SPENT_REVIEWERS_SQL = _spent_sql(False)
TOP_10_MOST_SPENT_REVIEWERS_ONE_NAME_SQL = _spent_sql(True)

SALES_PER_CATEGORY_YEAR_MONTH_SQL = CLEAN_TABLES_SQL + """
SELECT main_cat, reviewYear, reviewMonth, CAST(sum(CAST(price AS DECIMAL(28, 6))) AS DOUBLE) AS sales
FROM enriched GROUP BY ALL ORDER BY reviewYear, reviewMonth, main_cat
"""


def _helpful_sql(vote_expr: str, one_name: bool) -> str:
    winners = f"""
  SELECT reviewerID, sum(try_cast({vote_expr} AS DOUBLE)) AS votes FROM clean_reviews GROUP BY reviewerID
  ORDER BY votes DESC NULLS LAST, reviewerID ASC NULLS LAST LIMIT 10"""
    if one_name:
        return CLEAN_TABLES_SQL + f"""
, winners AS ({winners})
SELECT w.reviewerID, (SELECT min(reviewerName) FROM clean_reviews r WHERE r.reviewerID = w.reviewerID) AS reviewerName,
       w.votes
FROM winners w
"""
    return CLEAN_TABLES_SQL + f"""
, winners AS ({winners})
SELECT w.reviewerID, n.reviewerName, w.votes FROM winners w JOIN ({_NAMES_SQL}) n ON n.reviewerID = w.reviewerID
"""


TOP_10_HELPFUL_REVIEWERS_SQL = _helpful_sql("vote", False)
TOP_10_HELPFUL_REVIEWERS_THOUSANDS_SQL = _helpful_sql("replace(vote, ',', '')", False)
TOP_10_HELPFUL_REVIEWERS_ONE_NAME_SQL = _helpful_sql("vote", True)

REVIEWER_NAMES_SQL = "SELECT DISTINCT reviewerID, reviewerName FROM review_log"

TOP_REVIEWERS_SQL = """
SELECT reviewerID, count(*) AS reviews FROM review_log GROUP BY reviewerID
ORDER BY reviews DESC, reviewerID ASC NULLS LAST LIMIT 5
"""
