"""Raw and curated table schemas.

Raw records are read with explicit schemas: inference costs an extra pass over
the input and can fail on nested keys that differ only in case.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_STRINGS = T.ArrayType(T.StringType())

RAW_PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("asin", _S),
        T.StructField("title", _S),
        T.StructField("brand", _S),
        T.StructField("main_cat", _S),
        T.StructField("price", _S),
        T.StructField("category", _STRINGS),
        T.StructField("description", _STRINGS),
        T.StructField("feature", _STRINGS),
        T.StructField("also_buy", _STRINGS),
        T.StructField("also_view", _STRINGS),
        T.StructField("rank", _S),
        T.StructField("date", _S),
        T.StructField(
            "details",
            T.StructType(
                [
                    T.StructField("item_weight", _S),
                    T.StructField("shipping_weight", _S),
                    T.StructField("product_dimensions", _S),
                ]
            ),
        ),
        T.StructField("imageURL", _STRINGS),
    ]
)

RAW_REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("asin", _S),
        T.StructField("overall", T.DoubleType()),
        T.StructField("reviewText", _S),
        T.StructField("reviewTime", _S),
        T.StructField("reviewerID", _S),
        T.StructField("reviewerName", _S),
        T.StructField("summary", _S),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("vote", _S),
        T.StructField(
            "style",
            T.StructType(
                [
                    T.StructField("size", _S),
                    T.StructField("color", _S),
                    T.StructField("format", _S),
                ]
            ),
        ),
        T.StructField("image", _STRINGS),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("asin", _S),
        T.StructField("title", _S),
        T.StructField("brand", _S),
        T.StructField("main_cat", _S),
        T.StructField("price", T.DoubleType()),
    ]
)

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("asin", _S),
        T.StructField("overall", T.DoubleType()),
        T.StructField("reviewText", _S),
        T.StructField("reviewTime", T.DateType()),
        T.StructField("reviewerID", _S),
        T.StructField("reviewerName", _S),
        T.StructField("summary", _S),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("vote", _S),
        T.StructField("reviewYear", T.IntegerType()),
        T.StructField("reviewMonth", T.IntegerType()),
    ]
)

PRODUCT_COLUMNS = PRODUCT_SCHEMA.fieldNames()
REVIEW_COLUMNS = REVIEW_SCHEMA.fieldNames()
# Product columns attached to a review by the enrichment join.
PRODUCT_ATTRIBUTES = ["title", "brand", "main_cat", "price"]
ENRICHED_COLUMNS = REVIEW_COLUMNS + PRODUCT_ATTRIBUTES


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select exactly the schema's columns, in its order, cast to its types.

    A missing column is an error; extra columns are dropped.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
