"""Approximate summaries and sampling.

* Distinct reviewers per category and month: HyperLogLog sketches built per
  product and month, carried through the product join and merged per
  category, so the join sees one small sketch per group instead of every
  reviewer id.
* Price quantiles per category: running counts over the distinct prices.
* Heavy reviewers and most reviewed products: bounded-memory Misra-Gries
  summaries (``revlens.operators.sketches``).
* Stratified sample: an independent keep/drop decision for every enriched row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.joins import DEFAULT_ROWS_PER_TASK, skew_join
from revlens.operators.sketches import frequent_items
from revlens.plans.etl import CLEAN_TABLES_SQL, usable_products
from revlens.sources.schemas import REVIEW_COLUMNS

# HyperLogLog precision: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# Sample draws are hash values reduced to 53 bits, read as a fraction of 2^53.
_DRAW_SCALE = 1 << 53


def approx_distinct_reviewers_per_category_month(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL reviewer ids per category and month."""
    per_product = reviews.groupBy("asin", "reviewYear", "reviewMonth").agg(
        F.hll_sketch_agg("reviewerID", HLL_LG_K).alias("sketch")
    )
    dims = usable_products(products).select("asin", "main_cat")
    return (
        per_product.join(dims, "asin")
        .groupBy("main_cat", "reviewYear", "reviewMonth")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reviewers"))
    )


def approx_price_quantiles_per_category(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Count ``n``, median and 90th percentile of the non-NULL prices of the
    enriched rows (one value per row) per category.

    Reviews are counted per product before the join, then per category and
    price, so a hot product is one row; the quantiles are the first prices at
    which the running count reaches their share, members of the multiset."""
    counted = reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("n"))
    prices = (
        counted.join(usable_products(products).select("asin", "main_cat", "price"), "asin")
        .where(F.col("price").isNotNull()).groupBy("main_cat", "price").agg(F.sum("n").alias("n"))
    )
    upto = F.sum("n").over(Window.partitionBy("main_cat").orderBy("price"))
    of = F.sum("n").over(Window.partitionBy("main_cat"))

    def quantile(share: float) -> Column:
        return F.min(F.when(F.col("upto") >= share * F.col("of"), F.col("price")))

    return (
        prices.withColumn("upto", upto).withColumn("of", of)
        .groupBy("main_cat").agg(F.sum("n").alias("n"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))
    )


def approx_heavy_reviewers(review_log: DataFrame, share: float = 0.001, counters: int = 10_000) -> DataFrame:
    """Reviewers with at least ``share`` of all rows, from one bounded-memory
    pass. Listed: every reviewer at or above the share; never one below
    ``share - 1/(counters+1)``; ``reviews`` is within ``n/(2(counters+1))``.
    """
    summary, rows, decrement = frequent_items(review_log, "reviewerID", counters)
    upper = F.col("lower") + F.lit(decrement)
    return summary.where(upper >= F.lit(share * rows)).select(
        F.col("key").alias("reviewerID"),
        F.round(F.col("lower") + F.lit(decrement / 2.0)).cast("long").alias("reviews"),
    )


def approx_reviews_per_product(review_log: DataFrame, top: int = 100, counters: int = 2_000) -> DataFrame:
    """The ``top`` most reviewed products with an upper-bound review count
    (never below the truth, at most ``n/(counters+1)`` above), from a summary
    with ``counters`` counters per task. Ties by asin."""
    summary, _rows, decrement = frequent_items(review_log, "asin", counters)
    upper = (F.col("lower") + F.lit(decrement)).cast("long")
    return (
        summary.select(F.col("key").alias("asin"), upper.alias("reviews"))
        .orderBy(F.col("reviews").desc(), F.col("asin").asc())
        .limit(top)
    )


def stratified_review_sample(
    reviews: DataFrame,
    products: DataFrame,
    fraction: float = 0.01,
    seed: int = 17,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Each enriched row kept independently with probability ``fraction``, so
    every category is sampled at the same rate. Review columns plus
    ``main_cat``, ``brand`` and ``price``.

    The records of a product are numbered. A review draws the first number that
    it is kept with, which is a geometric draw, before it meets any record; most
    draw one that no product reaches and go no further. Later numbers are
    then drawn one by one. That gives every pair the same independent chance as
    drawing after the join would.

    Draws are hashes of the seed, the review's row id and the record's number.
    The id depends only on the input split and the row's position in it, so a
    retried task makes the same decisions. Read ``reviews`` and ``products`` from
    files (no shuffle before this function) for the ids to be stable.
    """
    if not 0 < fraction < 1:
        raise ValueError("fraction must lie between 0 and 1")

    def draw(*of) -> Column:
        return (F.pmod(F.xxhash64(F.lit(seed), *of), F.lit(_DRAW_SCALE)) + 0.5) / float(_DRAW_SCALE)

    records = usable_products(products).select("asin", "main_cat", "brand", "price", F.monotonically_increasing_id().alias("__row"))
    numbered = records.withColumn("__number", F.row_number().over(Window.partitionBy("asin").orderBy("__row"))).drop("__row")
    most = numbered.agg(F.max("__number")).first()[0] or 0
    first = 1 + F.floor(F.log(1 - draw("__review")) / math.log1p(-fraction))
    drawn = reviews.withColumn("__review", F.monotonically_increasing_id()).withColumn("__first", first).where(F.col("__first") <= most)
    met = skew_join(drawn, numbered, "asin", rows_per_task=rows_per_task)
    later = (F.col("__number") > F.col("__first")) & (draw("__review", "__number") < fraction)
    return met.where((F.col("__number") == F.col("__first")) | later).select(*REVIEW_COLUMNS, "main_cat", "brand", "price")


# Reference SQL (DuckDB dialect): exact counts, within the allowed error of
# the estimate.
APPROX_DISTINCT_REVIEWERS_EXACT_SQL = CLEAN_TABLES_SQL + """
SELECT main_cat, reviewYear, reviewMonth, count(DISTINCT reviewerID) AS reviewers FROM enriched GROUP BY ALL
"""
