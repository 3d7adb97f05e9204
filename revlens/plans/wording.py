"""What reviews talk about: words of complaint per category, and topics of the device families."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.joins import join_few, partitions_for
from revlens.operators.ranking import top_k_per_group
from revlens.plans.etl import CLEAN_TABLES_SQL, usable_products
from revlens.plans.extracts import extract_families
from revlens.sources import storage

# Settings of the topic model.
TOPICS = 8
VOCABULARY = 10_000
MIN_TEXTS = 5  # rarer words tell nothing about topics
PASSES = 40
SEED = 7
WORDS_SHOWN = 10

TOPIC_SHARES = "family string, reviewYear int, reviewMonth int, topic int, words string, reviews bigint, share double"


def words_of(text: Column) -> Column:
    """The longest runs of letters, in lower case; none for NULL."""
    return F.coalesce(F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0)), F.lower), F.array())


def complaint_words_per_category(reviews: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set poor reviews of a category apart from good ones:
    ``main_cat, rank, word, low_share, high_share``.

    Shares are those of the reviews rated 3 or less, and 4 or more, that contain
    the word; words are ranked by how much larger the first is, ties by word.
    Differences are compared as fractions of whole numbers, so they are exact.
    Reviews count once for each usable record of their product.
    """
    records = usable_products(products).groupBy("asin", "main_cat").agg(F.count(F.lit(1)).alias("copies"))
    rated = reviews.select(
        "asin", "reviewText", F.when(F.col("overall") <= 3, True).when(F.col("overall") >= 4, False).alias("low")
    ).where("low is not null")
    # An empty word stands for the whole review, so that one sum gives the totals, too.
    words = F.explode(F.concat(F.array(F.lit("")), F.array_distinct(words_of(F.col("reviewText")))))
    counts = (
        join_few(rated, records, "asin")
        .select("main_cat", "low", "copies", words.alias("word"))
        .groupBy("main_cat", "word")
        .agg(*[F.sum(F.when(low, F.col("copies")).otherwise(0)).alias(n) for n, low in (("low", F.col("low")), ("high", ~F.col("low")))])
    )
    totals = counts.where("word = ''").select("main_cat", F.col("low").alias("all_low"), F.col("high").alias("all_high"))
    wide = {n: F.col(n).cast("decimal(19,0)") for n in ("low", "high", "all_low", "all_high")}
    contrast = wide["low"] * wide["all_high"] - wide["high"] * wide["all_low"]  # over the same all_low * all_high
    apart = (
        counts.where("word != ''")
        .join(totals.where("all_low > 0 and all_high > 0"), "main_cat")
        .withColumn("contrast", contrast)
        .where("contrast > 0")
    )
    best = top_k_per_group(apart, ["main_cat"], [F.desc("contrast"), F.asc("word")], k, rank="rank")
    return best.select(
        "main_cat", "rank", "word", (F.col("low") / F.col("all_low")).alias("low_share"), (F.col("high") / F.col("all_high")).alias("high_share")
    )


def review_topics(reviews: DataFrame, products: DataFrame, rules: DataFrame, topics: int = TOPICS, passes: int = PASSES) -> DataFrame:
    """Monthly share of each topic in the reviews of every device family:
    ``family, reviewYear, reviewMonth, topic, words, reviews, share``.

    Topics are groups of words that occur together (latent Dirichlet
    allocation), learned from the families' distinct texts; ``words`` are the
    strongest ones, best first. A review is a mix of topics, and ``share`` is the
    mean over the month's ``reviews``, so the shares of a month add up to 1.
    Undated reviews and those without a known word are left out.
    """
    storage.ensure_checkpoint_dir(reviews.sparkSession)
    text = F.concat_ws(" ", "summary", "reviewText")
    rows = (
        extract_families(reviews, products, rules)
        .where("reviewYear is not null")
        .select("family", "reviewYear", "reviewMonth", words_of(text).alias("all_words"))
        .checkpoint()
    )
    distinct = rows.select("all_words").where(F.size("all_words") > 0).distinct().checkpoint()
    n_texts = distinct.count()
    if n_texts == 0:
        return reviews.sparkSession.createDataFrame([], TOPIC_SHARES)
    # The same texts in the same tasks and order give the same topics on every run.
    texts = distinct.repartition(partitions_for(n_texts, 100_000), "all_words").sortWithinPartitions("all_words")
    model = Pipeline(stages=[
        StopWordsRemover(inputCol="all_words", outputCol="telling_words"),
        CountVectorizer(inputCol="telling_words", outputCol="counts", vocabSize=VOCABULARY, minDF=min(MIN_TEXTS, 1 + n_texts // 100)),
        LDA(featuresCol="counts", k=topics, maxIter=passes, seed=SEED),
    ]).fit(texts)
    vocabulary = model.stages[1].vocabulary
    described = [
        (r.topic, " ".join(vocabulary[i] for i in r.termIndices)) for r in model.stages[2].describeTopics(WORDS_SHOWN).collect()
    ]
    words = F.create_map(*[F.lit(value) for pair in described for value in pair])
    mixed = model.transform(rows).withColumn("mix", vector_to_array("topicDistribution")).where(F.exists("mix", lambda share: share > 0))
    return (
        mixed.select("family", "reviewYear", "reviewMonth", F.posexplode("mix").alias("topic", "share"))
        .groupBy("family", "reviewYear", "reviewMonth", "topic")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("share").alias("share"))
        .select("family", "reviewYear", "reviewMonth", (F.col("topic") + 1).alias("topic"), words[F.col("topic")].alias("words"), "reviews", "share")
    )


COMPLAINT_WORDS_PER_CATEGORY_SQL = CLEAN_TABLES_SQL + r"""
, rated AS (
  SELECT main_cat, overall <= 3 AS low, row_number() OVER () AS id,
         list_distinct(list_transform(regexp_extract_all(coalesce(reviewText, ''), '\p{L}+'), lambda w: lower(w))) AS words
  FROM enriched WHERE overall <= 3 OR overall >= 4
),
totals AS (SELECT main_cat, count(*) FILTER (WHERE low) AS nl, count(*) FILTER (WHERE NOT low) AS nh FROM rated GROUP BY 1),
counts AS (
  SELECT main_cat, word, count(*) FILTER (WHERE low) AS l, count(*) FILTER (WHERE NOT low) AS h
  FROM (SELECT main_cat, low, unnest(words) AS word FROM rated) GROUP BY ALL
)
SELECT main_cat, CAST(rank AS INTEGER) AS rank, word, l / nl AS low_share, h / nh AS high_share
FROM (SELECT *, row_number() OVER (PARTITION BY main_cat ORDER BY l * nh - h * nl DESC, word) AS rank
      FROM counts JOIN totals USING (main_cat) WHERE nl > 0 AND nh > 0 AND l * nh > h * nl)
WHERE rank <= 10
"""
