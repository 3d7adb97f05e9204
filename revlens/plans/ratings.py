"""Ratings for comparing products, and the dense core of reviews for rating studies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.joins import broadcast_if_small, skew_join
from revlens.sources import storage

STEADINESS = 5.0  # how strongly ratings are drawn to the mean: as much as so many average reviews
PRECISION = 1e-6  # of the solution, in stars
MOST_STEPS = 500


def five_core_reviews(reviews: DataFrame, least: int = 5) -> DataFrame:
    """The largest set of reviews in which every reviewer has ``least`` products and every product ``least`` reviewers.

    Reviewers and products below that are removed again and again until none is
    left. Only distinct pairs take part; in the end, all rows of the pairs that
    stay are returned, repeats included.
    """
    storage.ensure_checkpoint_dir(reviews.sparkSession)
    pairs = reviews.select("reviewerID", "asin").dropna().distinct().checkpoint()
    before, left = -1, pairs.count()
    while left != before:
        for key in ("asin", "reviewerID"):
            enough = pairs.groupBy(key).count().where(F.col("count") >= least).select(key)
            pairs = skew_join(pairs, enough, key, "left_semi")
        pairs = pairs.checkpoint()
        before, left = left, pairs.count()
    return reviews.join(broadcast_if_small(pairs), ["reviewerID", "asin"], "left_semi").select(reviews.columns)


def fair_product_ratings(raw_reviews: DataFrame, steadiness: float = STEADINESS) -> DataFrame:
    """Product ratings corrected for how strictly each reviewer rates: ``asin, reviews, mean_rating, fair_rating``.

    Every rating is taken as the overall mean, plus what the product adds, plus
    what the reviewer adds. The two are chosen for the smallest squared errors
    plus ``steadiness`` times their own squares, so few reviews move them little.

    Reviewers are eliminated first, which leaves one equation per product. These
    are solved by conjugate gradients: each step is a sum per reviewer and one
    per product, and only totals reach the driver.
    """
    storage.ensure_checkpoint_dir(raw_reviews.sparkSession)
    rated = raw_reviews.where("asin is not null and reviewerID is not null and overall is not null")
    mean = rated.agg(F.avg("overall")).first()[0] or 0.0
    cells = rated.groupBy("reviewerID", "asin").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("overall") - mean).alias("over")).checkpoint()
    people = cells.groupBy("reviewerID").agg(F.sum("n").alias("all_n"), F.sum("over").alias("all_over"))

    def less_reviewers(value: Column, per_reviewer: DataFrame, name: str) -> DataFrame:
        """Per product, the sum of ``value`` less what its reviewers account for."""
        joined = skew_join(cells, per_reviewer, "reviewerID")
        return joined.groupBy("asin").agg(F.sum(value - F.col("n") * F.col("theirs")).alias(name), F.sum("n").alias("n"))

    theirs = people.select("reviewerID", (F.col("all_over") / (F.col("all_n") + steadiness)).alias("theirs"))
    start = less_reviewers(F.col("over"), theirs, "rest")
    # x: solution, rest: what is left to explain, step: direction; each scaled by the product's own weight.
    weight = F.col("n") + steadiness
    state = start.select("asin", "n", F.lit(0.0).alias("x"), "rest", (F.col("rest") / weight).alias("step")).checkpoint()
    size = state.agg(F.sum(F.col("rest") ** 2 / weight)).first()[0] or 0.0
    for _ in range(MOST_STEPS):
        if (state.agg(F.max(F.abs(F.col("rest") / steadiness))).first()[0] or 0.0) < PRECISION:
            break
        moved = skew_join(cells, state.select("asin", "step"), "asin")
        theirs = moved.groupBy("reviewerID").agg((F.sum(F.col("n") * F.col("step")) / (F.sum("n") + steadiness)).alias("theirs"))
        effect = less_reviewers(F.lit(0.0), theirs, "others").drop("n")
        state = state.join(effect, "asin").withColumn("effect", weight * F.col("step") + F.col("others")).checkpoint()
        length = size / state.agg(F.sum(F.col("step") * F.col("effect"))).first()[0]
        state = state.select("asin", "n", (F.col("x") + length * F.col("step")).alias("x"), (F.col("rest") - length * F.col("effect")).alias("rest"), "step")
        previous, size = size, state.agg(F.sum(F.col("rest") ** 2 / weight)).first()[0]
        state = state.withColumn("step", F.col("rest") / weight + size / previous * F.col("step"))
    else:
        raise RuntimeError(f"ratings did not settle within {MOST_STEPS} steps")
    means = raw_reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("reviews"), F.avg("overall").alias("mean_rating"))
    return means.join(state.select("asin", "x"), "asin", "left").select(
        "asin", "reviews", "mean_rating", (F.coalesce("x", F.lit(0.0)) + mean).alias("fair_rating")
    )
