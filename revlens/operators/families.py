"""Device families: which catalogue records belong to which family.

A family rule says: a product record whose category and brand equal the rule's
scope and whose title contains the rule's term is in (``include``) or kept out
of (``exclude``) the family. A record is in a family when it matches at least
one include term and no exclude term; title tests are case-sensitive substring
tests and a NULL title matches nothing.

A family with exclude terms is a set difference, so identical records (same
asin, title, brand, category and price) count once in it; in the other
families every record counts, so a product listed twice repeats its reviews.

The tagging is a join of the distinct product records with the rule table, so
any number of rules works without collecting them anywhere; Spark's
size-checked join selection broadcasts the rule table when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.sources.schemas import PRODUCT_COLUMNS

# Catalogue scope of the built-in device families: category, brand.
DEVICE_SCOPE = ("Amazon Devices", "Amazon")

# Built-in device families: family name, title terms that put a record in the
# family, title terms that keep it out.
DEVICE_FAMILIES = [
    ("echo", ["Echo"], []),
    ("fire_tv_stick", ["Fire TV Stick"], []),
    ("fire_tv", ["Fire TV"], ["Fire TV Stick"]),
    ("fire_tablets", ["Fire HD", "Fire Tablet"], []),
    ("security_cameras", ["Security"], []),
    ("tap", ["Amazon Tap"], []),
    ("kindle", [
        "E-reader",
        "E Ink Display",
        "Wireless Reading Device",
        "Kindle Voyage",
        "Kindle Paperwhite",
        "Kindle Oasis",
    ], []),
]

RULE_SCHEMA = T.StructType(
    [
        T.StructField("family", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("main_cat", T.StringType()),
        T.StructField("brand", T.StringType()),
    ]
)


def builtin_rules(spark: SparkSession, families: list[str] | None = None) -> DataFrame:
    """The built-in device family rules as a rule table (optionally only some
    families)."""
    cat, brand = DEVICE_SCOPE
    rows = []
    for family, include, exclude in DEVICE_FAMILIES:
        if families is not None and family not in families:
            continue
        rows += [(family, term, "include", cat, brand) for term in include]
        rows += [(family, term, "exclude", cat, brand) for term in exclude]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def family_members(products: DataFrame, rules: DataFrame) -> DataFrame:
    """``(asin, family, copies)``: how many times each product is in each family.

    ``copies`` is the number of matching records of the asin, counting
    identical records once in families that have exclude terms.
    """
    rules = rules.select("family", "term", "mode", F.col("main_cat").alias("r_cat"), F.col("brand").alias("r_brand"))
    scopes = rules.select(F.col("r_cat").alias("main_cat"), F.col("r_brand").alias("brand")).distinct()
    scoped = products.join(scopes, ["main_cat", "brand"], "left_semi")
    records = scoped.groupBy(*PRODUCT_COLUMNS).agg(F.count(F.lit(1)).alias("records"))
    hits = records.join(
        rules,
        (records["main_cat"] == rules["r_cat"])
        & (records["brand"] == rules["r_brand"])
        & records["title"].contains(rules["term"]),
    )
    verdict = hits.groupBy(*PRODUCT_COLUMNS, "records", "family").agg(
        F.max((F.col("mode") == "include").cast("int")).alias("included"),
        F.max((F.col("mode") == "exclude").cast("int")).alias("excluded"),
    )
    set_difference = rules.where(F.col("mode") == "exclude").select("family").distinct().withColumn(
        "collapse", F.lit(True)
    )
    members = verdict.where((F.col("included") == 1) & (F.col("excluded") == 0)).join(
        set_difference, "family", "left"
    )
    copies = F.when(F.col("collapse"), F.lit(1)).otherwise(F.col("records"))
    return members.groupBy("asin", "family").agg(F.sum(copies).alias("copies"))
