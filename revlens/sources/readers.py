"""Readers for raw dumps and curated tables.

Raw dumps are JSON Lines (plain or compressed; Spark picks the codec from the
file extension) or Parquet files carrying the same field names. Curated tables
are Parquet with Hive-style partition folders, discovered on read so that
filters on partition columns prune whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources.schemas import (
    PRODUCT_SCHEMA,
    RAW_PRODUCT_SCHEMA,
    RAW_REVIEW_SCHEMA,
    REVIEW_SCHEMA,
)


def _read_raw(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise ValueError(f"unknown raw format {fmt!r}")


def read_raw_products(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Raw catalogue records with the explicit raw schema."""
    return _read_raw(spark, path, RAW_PRODUCT_SCHEMA, fmt)


def read_raw_reviews(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Raw review records with the explicit raw schema."""
    return _read_raw(spark, path, RAW_REVIEW_SCHEMA, fmt)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Curated products, partitioned by ``main_cat``, in schema column order.

    Partition folders don't tell ``''`` from NULL. Curated records always have
    a category, so what reads as NULL was ``''``.
    """
    stored = spark.read.schema(PRODUCT_SCHEMA).parquet(path)
    return stored.withColumn("main_cat", F.coalesce("main_cat", F.lit(""))).select(PRODUCT_SCHEMA.fieldNames())


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Curated reviews, partitioned by ``reviewYear``/``reviewMonth``."""
    return spark.read.schema(REVIEW_SCHEMA).parquet(path).select(REVIEW_SCHEMA.fieldNames())


class SourceTables:
    """The raw input tables of one data folder.

    The folder holds ``product_meta.parquet`` (raw catalogue records),
    ``review_log.parquet`` (raw reviews) and ``family_rules.parquet`` (device
    family rules). Each accessor returns a lazy DataFrame.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def product_meta(self) -> DataFrame:
        return read_raw_products(self.spark, self.path("product_meta"), fmt="parquet")

    def review_log(self) -> DataFrame:
        return read_raw_reviews(self.spark, self.path("review_log"), fmt="parquet")

    def family_rules(self) -> DataFrame:
        return self.spark.read.parquet(self.path("family_rules"))
