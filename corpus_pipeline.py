"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before kept. ``run`` writes every
stage's result to the session's shared checkpoint folder and reads it again,
so a lost executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revlens.llm import language, near_text, packing, quality_rules
from revlens.sources import storage


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that aren't prose, and documents that fail the quality rules."""
    return quality_rules.keep_clean(docs)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents without a certain main language; if none is labelled, only those without letters."""
    return language.keep_determined(docs, language.train(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_text.keep_first(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into training sequences with a steady mix of sources."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality rules", clean),
    ("language ID", identify_language),
    ("MinHash near-dedup", deduplicate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        saved = storage.new_scratch_path(spark, name.lower().replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(saved)
        docs = spark.read.parquet(saved)
    return docs
