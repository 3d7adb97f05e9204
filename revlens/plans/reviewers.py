"""How long reviewers stay, and whose review texts are copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.joins import BROADCAST_MAX_ROWS, cache_and_count, join_few
from revlens.plans.etl import CLEAN_TABLES_SQL


def reviewer_first_last_review(reviews: DataFrame) -> DataFrame:
    """First and last review date and number of active months per reviewer.

    Undated rows add nothing; a reviewer with only such rows has no dates and
    0 months. Months are counted over (reviewer, month) rows, so that a busy
    reviewer is spread before the final count."""
    months = reviews.groupBy("reviewerID", "reviewYear", "reviewMonth").agg(
        F.min("reviewTime").alias("first"), F.max("reviewTime").alias("last")
    )
    return months.groupBy("reviewerID").agg(
        F.min("first").alias("first_review"), F.max("last").alias("last_review"), F.count("first").alias("active_months")
    )


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """Of the reviewers who began in each year, how many write in each later year."""
    years = reviews.where(F.col("reviewYear").isNotNull()).select("reviewerID", "reviewYear").distinct()
    began = years.groupBy("reviewerID").agg(F.min("reviewYear").alias("cohort_year"))
    active = years.join(began, "reviewerID").groupBy("cohort_year", "reviewYear").agg(F.count(F.lit(1)).alias("active"))
    cohorts = active.where("cohort_year = reviewYear").select("cohort_year", F.col("active").alias("reviewers"))
    return active.join(cohorts, "cohort_year").select(
        "cohort_year", "reviewYear", "reviewers", "active", (F.col("active") / F.col("reviewers")).alias("share")
    )


def plain_text(text: Column) -> Column:
    """``text`` in lower case, with single blanks for white space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), "[ \\t\\n\\r]+", " "))


def copied_review_texts(raw: DataFrame) -> DataFrame:
    """Texts that two or more reviewers posted, but for case and white space.

    Texts with two reviewers are found first, by a hash of the text; only their
    reviews are counted, without the text. Distinct values are taken before they
    are counted, so a text that very many rows share is spread over tasks."""
    posts = raw.select(plain_text(F.col("reviewText")).alias("text"), "reviewerID", "asin", "unixReviewTime").where("text != ''")
    posts = posts.withColumn("key", F.unhex(F.sha2("text", 256)))
    ends = posts.groupBy("key").agg(F.min("text").alias("text"), F.min("reviewerID").alias("first"), F.max("reviewerID").alias("last"))
    texts, _ = cache_and_count(ends.where("first != last").select("key", "text"))
    reviews = join_few(posts.drop("text"), texts.select("key"), "key", max_rows=BROADCAST_MAX_ROWS).distinct()
    by_reviewer = reviews.groupBy("key", "reviewerID").agg(F.count(F.lit(1)).alias("reviews"))
    products = reviews.select("key", "asin").distinct().groupBy("key").agg(F.count("asin").alias("products"))
    copied = by_reviewer.groupBy("key").agg(F.count("reviewerID").alias("reviewers"), F.sum("reviews").alias("reviews"))
    return copied.join(products, "key").join(texts, "key").select("text", "reviewers", "products", "reviews")


REVIEWER_FIRST_LAST_REVIEW_SQL = CLEAN_TABLES_SQL + """
SELECT reviewerID, min(reviewTime) AS first_review, max(reviewTime) AS last_review,
       count(DISTINCT date_trunc('month', reviewTime)) AS active_months
FROM clean_reviews GROUP BY reviewerID
"""

REVIEWER_RETENTION_SQL = CLEAN_TABLES_SQL + """
, dated AS (
  SELECT reviewerID, reviewYear, min(reviewYear) OVER (PARTITION BY reviewerID) AS cohort_year
  FROM clean_reviews WHERE reviewYear IS NOT NULL
)
SELECT cohort_year, reviewYear, reviewers, count(DISTINCT reviewerID) AS active,
       count(DISTINCT reviewerID) / reviewers AS share
FROM dated JOIN (SELECT cohort_year, count(DISTINCT reviewerID) AS reviewers FROM dated GROUP BY 1) USING (cohort_year)
GROUP BY cohort_year, reviewYear, reviewers
"""

COPIED_REVIEW_TEXTS_SQL = r"""
SELECT text, count(DISTINCT reviewerID) AS reviewers, count(DISTINCT asin) AS products,
       count(DISTINCT (reviewerID, asin, unixReviewTime)) AS reviews
FROM (SELECT *, trim(regexp_replace(lower(reviewText), '[ \t\n\r]+', ' ', 'g')) AS text FROM review_log)
WHERE text != '' GROUP BY text HAVING count(DISTINCT reviewerID) > 1
"""
