"""Products that the same people review."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.joins import broadcast_if_small
from revlens.sources import storage

LEAST_REVIEWERS = 10
LEAST_SHARE = 0.001


def products_reviewed_together(
    raw_reviews: DataFrame, least_reviewers: int = LEAST_REVIEWERS, least_share: float = LEAST_SHARE
) -> DataFrame:
    """Frequent sets of products, a row per product in a set: ``others, asin, reviewers, confidence, lift``.

    A set is frequent when ``least_reviewers`` and ``least_share`` of all
    reviewers reviewed all of it. ``others`` is the rest of the set, sorted and
    joined by blanks; ``confidence`` is the share of its reviewers who also
    reviewed ``asin``, and ``lift`` how many times the usual share that is.

    Products that are not frequent by themselves can't be in a set, so they go
    first. That leaves at most the mean basket size divided by ``least_share``
    products, which bounds every basket, also that of a reviewer of everything.
    """
    storage.ensure_checkpoint_dir(raw_reviews.sparkSession)
    pairs = raw_reviews.select("reviewerID", "asin").dropna().distinct().checkpoint()
    baskets = pairs.select("reviewerID").distinct().count()
    least = max(least_reviewers, math.ceil(baskets * least_share - 1e-9))
    frequent = pairs.groupBy("asin").count().where(F.col("count") >= least).select("asin")
    items = pairs.join(broadcast_if_small(frequent), "asin", "left_semi").groupBy("reviewerID").agg(F.collect_list("asin").alias("items"))
    # Baskets of one product can't hold a set, but count for the product itself.
    # The miner takes a share of its baskets; half a basket less than `least` rounds up to it.
    items = items.checkpoint()
    share = (least - 0.5) / max(1, items.count())
    if share >= 1:
        return raw_reviews.sparkSession.createDataFrame([], "others string, asin string, reviewers bigint, confidence double, lift double")
    found = FPGrowth(itemsCol="items", minSupport=share).fit(items).freqItemsets
    sets = found.select(F.array_sort("items").alias("items"), F.col("freq").alias("reviewers")).checkpoint()
    known = sets.select(F.array_join("items", " ").alias("name"), F.col("reviewers").alias("known"))
    rows = sets.where(F.size("items") > 1).select("items", "reviewers", F.explode("items").alias("asin")).select(
        F.array_join(F.array_remove("items", F.col("asin")), " ").alias("others"), "asin", "reviewers"
    )
    confidence = F.col("reviewers") / F.col("of_others")
    return (
        rows.join(known.toDF("others", "of_others"), "others")
        .join(known.toDF("asin", "of_asin"), "asin")
        .select("others", "asin", "reviewers", confidence.alias("confidence"), (confidence / (F.col("of_asin") / baskets)).alias("lift"))
    )
