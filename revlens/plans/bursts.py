"""Signs of manipulated reviews: bursts, copied texts, and ratings without either."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.joins import BROADCAST_MAX_ROWS, join_few
from revlens.plans.etl import CLEAN_TABLES_SQL
from revlens.plans.reviewers import copied_review_texts, plain_text

# A day is busy when the week up to it has at least LEAST reviewers and TIMES the weekly average of the year before.
WEEK = 7
YEAR = 52 * WEEK
LEAST = 5
TIMES = 3
# Shorter texts, such as "great product", are the same by chance.
LEAST_COPIED = 50


def review_bursts(reviews: DataFrame) -> DataFrame:
    """Periods in which a product got far more reviews than usual:
    ``asin, first_day, last_day, reviews, usual``.

    Reviewers count once per product and day, so repeats change nothing. Only
    days with a full year of history behind them can be busy. Busy days at most
    a week apart form one burst, which starts six days before the first of them.
    ``usual`` is the weekly average of the year before that first busy week.

    Rows are added up per product and day first, so what meets in one task is a
    product's calendar, however many reviews it has.
    """
    daily = (
        reviews.where("reviewTime is not null and asin is not null")
        .select("asin", F.unix_date("reviewTime").alias("day"), "reviewerID")
        .distinct()
        .groupBy("asin", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    by_day = Window.partitionBy("asin").orderBy("day")
    counted = daily.select(
        "asin",
        "day",
        F.sum("n").over(by_day.rangeBetween(1 - WEEK, 0)).alias("recent"),
        F.coalesce(F.sum("n").over(by_day.rangeBetween(1 - WEEK - YEAR, -WEEK)), F.lit(0)).alias("year_before"),
        F.sum("n").over(by_day).alias("so_far"),
        F.min("day").over(by_day).alias("first"),
    )
    weeks = YEAR // WEEK
    busy = counted.where(
        (F.col("first") <= F.col("day") - (WEEK + YEAR - 1)) & (F.col("recent") >= LEAST) & (F.col("recent") * weeks >= TIMES * F.col("year_before"))
    )
    starts = F.coalesce(F.col("day") - F.lag("day").over(by_day) > WEEK, F.lit(True))
    numbered = busy.withColumn("starts", starts.cast("int")).withColumn("burst", F.sum("starts").over(by_day))
    return (
        numbered.groupBy("asin", "burst")
        .agg(F.min_by(F.struct("day", "recent", "so_far", "year_before"), "day").alias("head"), F.max_by(F.struct("day", "so_far"), "day").alias("tail"))
        .select(
            "asin",
            F.date_from_unix_date(F.col("head.day") - (WEEK - 1)).alias("first_day"),
            F.date_from_unix_date("tail.day").alias("last_day"),
            (F.col("tail.so_far") - F.col("head.so_far") + F.col("head.recent")).alias("reviews"),
            (F.col("head.year_before") / weeks).alias("usual"),
        )
    )


def with_suspicions(reviews: DataFrame) -> DataFrame:
    """``reviews`` with ``reasons`` for suspecting each: an array of ``burst`` and ``copied``, empty for most.

    ``burst``: written in a burst of its product. ``copied``: its text, of at
    least ``LEAST_COPIED`` characters, was posted by several reviewers.

    Bursts and copied texts are few beside the reviews, so whole reviews stay
    where they are unless there are very many of either.
    """
    periods = review_bursts(reviews).groupBy("asin").agg(F.collect_list(F.struct("first_day", "last_day")).alias("bursts"))
    copied = copied_review_texts(reviews).where(F.char_length("text") >= LEAST_COPIED)
    copied = copied.select(F.unhex(F.sha2("text", 256)).alias("text_key"), F.lit(True).alias("copied"))
    dated = join_few(reviews, periods, "asin", how="left", max_rows=BROADCAST_MAX_ROWS)
    keyed = dated.withColumn("text_key", F.unhex(F.sha2(plain_text(F.col("reviewText")), 256)))
    joined = join_few(keyed, copied, "text_key", how="left", max_rows=BROADCAST_MAX_ROWS)
    in_burst = F.exists("bursts", lambda b: F.col("reviewTime").between(b["first_day"], b["last_day"]))
    reasons = F.array_compact(F.array(F.when(in_burst, "burst"), F.when(F.col("copied"), "copied")))
    return joined.select(*reviews.columns, reasons.alias("reasons"))


REVIEW_BURSTS_SQL = CLEAN_TABLES_SQL + """
, daily AS (SELECT asin, reviewTime AS day, count(DISTINCT reviewerID) AS n FROM clean_reviews WHERE reviewTime IS NOT NULL GROUP BY ALL),
counted AS (
  SELECT d.asin, d.day, coalesce(sum(e.n) FILTER (WHERE e.day >= d.day - 6), 0) AS recent,
         coalesce(sum(e.n) FILTER (WHERE e.day BETWEEN d.day - 370 AND d.day - 7), 0) / 52 AS usual, min(e.day) <= d.day - 370 AS known
  FROM daily d JOIN daily e ON d.asin = e.asin AND e.day <= d.day GROUP BY d.asin, d.day
),
busy AS (
  SELECT *, day - lag(day) OVER (PARTITION BY asin ORDER BY day) AS gap
  FROM counted WHERE known AND recent >= 5 AND recent >= 3 * usual
),
bursts AS (
  SELECT asin, min(day) - 6 AS first_day, max(day) AS last_day, arg_min(usual, day) AS usual
  FROM (SELECT *, sum(CASE WHEN gap <= 7 THEN 0 ELSE 1 END) OVER (PARTITION BY asin ORDER BY day) AS burst FROM busy)
  GROUP BY asin, burst
)
SELECT b.asin, first_day, last_day, CAST(sum(n) AS BIGINT) AS reviews, usual
FROM bursts b JOIN daily d ON b.asin = d.asin AND d.day BETWEEN first_day AND last_day GROUP BY ALL
"""

TRUSTED_RATINGS_SQL = REVIEW_BURSTS_SQL.replace("SELECT b.asin, first_day", ", found AS (SELECT b.asin, first_day") + r"""
),
plain AS (
  SELECT *, trim(regexp_replace(lower(reviewText), '[ \t\n\r]+', ' ', 'g')) AS text FROM clean_reviews
),
copied AS (SELECT text FROM plain WHERE length(text) >= 50 GROUP BY text HAVING count(DISTINCT reviewerID) > 1),
marked AS (
  SELECT asin, overall, coalesce(text IN (SELECT text FROM copied), false)
         OR EXISTS (SELECT * FROM found f WHERE f.asin = p.asin AND p.reviewTime BETWEEN f.first_day AND f.last_day) AS suspect
  FROM plain p
)
SELECT asin, count(*) AS reviews, count(*) FILTER (WHERE suspect) AS suspect, avg(overall) AS mean_rating,
       avg(overall) FILTER (WHERE NOT suspect) AS trusted_rating
FROM marked GROUP BY asin
"""
