"""Category statistics over the enriched reviews and the catalogue.

As in the reports, reviews are aggregated per product (and month or rating)
before they meet the product records, so the join sees at most one row per
product and group however many reviews a product has. Sums that feed means are
exact (decimal) so results do not depend on the order of partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.cleaning import read_vote
from revlens.plans.etl import CLEAN_TABLES_SQL, usable_products

_EXACT = "decimal(28,6)"


def _per_product(reviews: DataFrame, keys, **aggs) -> DataFrame:
    exprs = [F.count(F.lit(1)).alias("n")] + [e.alias(name) for name, e in aggs.items()]
    return reviews.groupBy("asin", *keys).agg(*exprs)


def _with_product(facts: DataFrame, products: DataFrame, *cols: str) -> DataFrame:
    return facts.join(usable_products(products).select("asin", *cols), "asin")


def rating_histogram(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Enriched reviews per category, brand (as stored) and star rating."""
    facts = _per_product(reviews, ["overall"])
    return (
        _with_product(facts, products, "main_cat", "brand")
        .groupBy("main_cat", "brand", "overall")
        .agg(F.sum("n").alias("count"))
    )


def rating_trend_per_category(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Review count and mean star rating per category and month (NULL ratings
    skipped in the mean; NULL when a group has none)."""
    facts = _per_product(
        reviews,
        ["reviewYear", "reviewMonth"],
        rating_sum=F.sum(F.col("overall").cast(_EXACT)),
        rated=F.count("overall"),
    )
    return (
        _with_product(facts, products, "main_cat")
        .groupBy("main_cat", "reviewYear", "reviewMonth")
        .agg(
            F.sum("n").alias("reviews"),
            (F.sum("rating_sum").cast("double") / F.sum("rated")).alias("mean_rating"),
        )
    )


def verified_review_share(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Enriched reviews, verified-purchase reviews and their share per
    category and review year (undated reviews form the NULL year)."""
    facts = _per_product(reviews, ["reviewYear"], verified=F.count_if(F.col("verified")))
    return (
        _with_product(facts, products, "main_cat")
        .groupBy("main_cat", "reviewYear")
        .agg(F.sum("n").alias("reviews"), F.sum("verified").alias("verified"))
        .withColumn("share", F.col("verified") / F.col("reviews"))
    )


def price_stats_per_category(products: DataFrame) -> DataFrame:
    """Catalogue price statistics per category over the usable records,
    repeats included: record count, priced count, min, max and mean price."""
    return usable_products(products).groupBy("main_cat").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (F.sum(F.col("price").cast(_EXACT)).cast("double") / F.count("price")).alias("mean_price"),
    )


def helpful_votes_per_category(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Helpful votes per category and review year: enriched reviews, reviews
    with a readable vote, the summed votes and the share of voted reviews.
    Votes that are not plain numbers (``1,204``) count as unreadable."""
    facts = _per_product(
        reviews,
        ["reviewYear"],
        voted=F.count(read_vote(F.col("vote"))),
        votes=F.sum(read_vote(F.col("vote"))),
    )
    return (
        _with_product(facts, products, "main_cat")
        .groupBy("main_cat", "reviewYear")
        .agg(F.sum("n").alias("reviews"), F.sum("voted").alias("voted_reviews"), F.sum("votes").alias("votes"))
        .withColumn("voted_share", F.col("voted_reviews") / F.col("reviews"))
    )


def brand_rating_trend(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Review count and mean star rating per category, brand (as stored) and
    month, for brand dashboards."""
    facts = _per_product(
        reviews,
        ["reviewYear", "reviewMonth"],
        rating_sum=F.sum(F.col("overall").cast(_EXACT)),
        rated=F.count("overall"),
    )
    return (
        _with_product(facts, products, "main_cat", "brand")
        .groupBy("main_cat", "brand", "reviewYear", "reviewMonth")
        .agg(
            F.sum("n").alias("reviews"),
            (F.sum("rating_sum").cast("double") / F.sum("rated")).alias("mean_rating"),
        )
    )


# Reference SQL (DuckDB dialect), used by the tests.

RATING_HISTOGRAM_SQL = CLEAN_TABLES_SQL + """
SELECT main_cat, brand, overall, count(*) AS count FROM enriched GROUP BY ALL
"""

RATING_TREND_PER_CATEGORY_SQL = CLEAN_TABLES_SQL + """
SELECT main_cat, reviewYear, reviewMonth, count(*) AS reviews,
       CAST(sum(CAST(overall AS DECIMAL(28, 6))) AS DOUBLE) / count(overall) AS mean_rating
FROM enriched GROUP BY ALL
"""

VERIFIED_REVIEW_SHARE_SQL = CLEAN_TABLES_SQL + """
SELECT main_cat, reviewYear, count(*) AS reviews, count(*) FILTER (WHERE verified) AS verified,
       count(*) FILTER (WHERE verified) / count(*) AS share
FROM enriched GROUP BY ALL
"""

PRICE_STATS_PER_CATEGORY_SQL = CLEAN_TABLES_SQL + """
SELECT main_cat, count(*) AS records, count(price) AS priced, min(price) AS min_price, max(price) AS max_price,
       CAST(sum(CAST(price AS DECIMAL(28, 6))) AS DOUBLE) / count(price) AS mean_price
FROM usable_products GROUP BY main_cat
"""

HELPFUL_VOTES_PER_CATEGORY_SQL = CLEAN_TABLES_SQL + """
SELECT main_cat, reviewYear, count(*) AS reviews, count(try_cast(vote AS DOUBLE)) AS voted_reviews,
       sum(try_cast(vote AS DOUBLE)) AS votes, count(try_cast(vote AS DOUBLE)) / count(*) AS voted_share
FROM enriched GROUP BY ALL
"""

BRAND_RATING_TREND_SQL = CLEAN_TABLES_SQL + """
SELECT main_cat, brand, reviewYear, reviewMonth, count(*) AS reviews,
       CAST(sum(CAST(overall AS DECIMAL(28, 6))) AS DOUBLE) / count(overall) AS mean_rating
FROM enriched GROUP BY ALL
"""
