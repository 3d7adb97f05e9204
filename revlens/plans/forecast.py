"""Outlook for the monthly number of reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.plans.reports import category_count

# First forecast month: year and month.
START = (2017, 10)
MONTHS = 12
SEASONS = 3  # years that show how reviews spread over a year


def review_forecast(reviews: DataFrame, products: DataFrame, start: tuple[int, int] = START) -> DataFrame:
    """Expected reviews per category for a year from ``start``: ``main_cat, reviewYear, reviewMonth, forecast``.

    A category keeps its reviews of the last twelve months, grown as all
    categories together grew over the year before, and spread over the year as
    all reviews of the last ``SEASONS`` years were. Single categories have too
    few reviews a month to show a season or a trend of their own. Nothing from
    ``start`` on is used. Every category with an earlier dated review gets
    twelve rows; those without any in the last year get 0.
    """
    first = start[0] * 12 + start[1] - 1
    month = F.col("reviewYear") * 12 + F.col("reviewMonth") - 1
    counts = category_count(reviews, products).withColumn("ago", first - month).where("ago > 0")
    # All categories together, a column per month back from the start.
    recent = [F.coalesce(F.sum(F.when(F.col("ago") == i, F.col("count"))), F.lit(0)).alias(f"m{i}") for i in range(1, MONTHS * SEASONS + 1)]
    levels = counts.groupBy("main_cat").agg(F.sum(F.when(F.col("ago") <= MONTHS, F.col("count")).otherwise(0)).alias("level"))
    totals = [float(v) for v in counts.agg(*recent).first()]  # newest first
    years = [totals[i : i + MONTHS] for i in range(0, len(totals), MONTHS)]
    growth = sum(years[0]) / sum(years[1]) if sum(years[1]) else 1.0
    shares = [[n / sum(year) for n in year] for year in years if sum(year)]
    season = [sum(year[-1 - i] for year in shares) / len(shares) if shares else 0.0 for i in range(MONTHS)]
    ahead = [
        F.struct(F.lit((first + i) // 12).alias("reviewYear"), F.lit((first + i) % 12 + 1).alias("reviewMonth"), F.lit(season[i] * growth).alias("factor"))
        for i in range(MONTHS)
    ]
    return levels.select("main_cat", "level", F.inline(F.array(*ahead))).select(
        "main_cat", "reviewYear", "reviewMonth", (F.col("level") * F.col("factor")).alias("forecast")
    )
