"""Review sentiment: a text classifier trained on star ratings.

Ratings of 4 or 5 label a review positive, 1 or 2 negative; 3 and missing
ratings carry no label. The model is a Spark ML pipeline (tokenizer, hashed
term frequencies, inverse document frequency, logistic regression), so every
step is a distributed pass over the reviews; hashing keeps the feature space
fixed and avoids collecting a vocabulary.

The model learns from reviews up to ``TRAIN_UNTIL`` and scores the years after
it, so it is always evaluated on reviews it has not seen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.joins import partitions_for
from revlens.plans.extracts import SENTIMENT_YEARS, sentiment_input_extracts

# Last review year used for training.
TRAIN_UNTIL = 2016
# Size of the hashed feature space (unigrams and bigrams).
FEATURES = 1 << 18
# Bytes of text that one task learns from; its features take about five times as much.
TEXT_PER_TASK = 32_000_000


def sentiment_label() -> Column:
    """1 for ratings of 4 or more, 0 for 2 or less, NULL otherwise."""
    return F.when(F.col("overall") >= 4, F.lit(1.0)).when(F.col("overall") <= 2, F.lit(0.0))


def _text() -> Column:
    return F.concat_ws(" ", F.coalesce("summary", F.lit("")), F.coalesce("reviewText", F.lit("")))


def sentiment_pipeline() -> Pipeline:
    """Unfitted pipeline from a ``text`` column to ``probability``."""
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    joined = SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=FEATURES)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    # Three levels of adding up keep the number of gradients that reach the driver small.
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.001, aggregationDepth=3)
    return Pipeline(stages=[words, pairs, joined, tf, idf, lr])


def train_sentiment_model(reviews: DataFrame, train_until: int = TRAIN_UNTIL) -> PipelineModel:
    """Fit the pipeline on labelled reviews up to ``train_until``.

    The features of a task's reviews are kept and read again in every iteration,
    so the reviews are dealt out by the size of their texts, not as the files hold them.
    """
    train = (
        reviews.where(F.col("reviewYear") <= train_until)
        .select(_text().alias("text"), sentiment_label().alias("label"))
        .where(F.col("label").isNotNull())
    )
    return sentiment_pipeline().fit(_dealt(train))


def _dealt(texts: DataFrame) -> DataFrame:
    """``texts`` in even partitions of about ``TEXT_PER_TASK`` bytes; fewer bytes stay where they are."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = partitions_for(size, TEXT_PER_TASK)
    return texts.repartition(parts) if parts > 1 else texts


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``probability`` (of positive) and ``prediction`` (1 when the
    probability is at least 0.5) to ``rows``."""
    scored = model.transform(rows.withColumn("text", _text()))
    probability = vector_to_array("probability")[1]
    return scored.withColumn("p_positive", probability).select(
        *rows.columns,
        (F.col("p_positive") >= 0.5).cast("int").alias("prediction"),
        F.col("p_positive").alias("probability"),
    )


def review_sentiment_model(reviews: DataFrame, years: tuple[int, int] = SENTIMENT_YEARS) -> DataFrame:
    """Predicted sentiment of every labelled review of ``years``:
    ``asin, reviewerID, unixReviewTime, prediction, probability``."""
    model = train_sentiment_model(reviews)
    target = reviews.where(F.col("reviewYear").between(*years) & sentiment_label().isNotNull())
    return score(model, target.select("asin", "reviewerID", "unixReviewTime", "summary", "reviewText")).select(
        "asin", "reviewerID", "unixReviewTime", "prediction", "probability"
    )


def family_sentiment_trend(reviews: DataFrame, products: DataFrame, rules: DataFrame) -> DataFrame:
    """Monthly share of reviews predicted positive per device family, over
    the family extracts of the sentiment years: ``family, reviewYear,
    reviewMonth, reviews, positive, positive_share``."""
    model = train_sentiment_model(reviews)
    rows = sentiment_input_extracts(reviews, products, rules).select(
        "family", "reviewYear", "reviewMonth", "summary", "reviewText"
    )
    return (
        score(model, rows)
        .groupBy("family", "reviewYear", "reviewMonth")
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("prediction").alias("positive"))
        .withColumn("positive_share", F.col("positive") / F.col("reviews"))
    )
