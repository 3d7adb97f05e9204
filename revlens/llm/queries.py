"""Corpus jobs over a folder of Parquet tables, as functions of (spark, folder)."""

from __future__ import annotations

import hashlib
import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (
    byte_bpe,
    language,
    near_text,
    near_vectors,
    packing,
    pitman_yor,
    quality_model,
    quality_rules,
    secret_scan,
    vector_codes,
    warc,
    whitening,
)
from revlens.llm.columns import in_fold, read_table
from revlens.sources import storage


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2048 tokens, with a checksum of each piece's ids."""
    packed = packing.pack(read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their byte-level ids and of the bytes decoded from them."""
    coded = byte_bpe.encode(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"), decoded=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of all documents and whether the cleaning rules keep them."""
    return quality_rules.judge(read_table(spark, folder, "documents")).drop("cleaned")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of all documents, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = language.train(docs.where(~held_out))
    return language.label(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from four fifths of the labelled ones."""
    storage.ensure_checkpoint_dir(spark)
    measured = quality_model.measure(read_table(spark, folder, "documents")).checkpoint()
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = quality_model.fit(measured.where(~held_out).join(labels, "doc_id"), "quality")
    return quality_model.score(measured, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages written to WARC archives and read back: size, digest and kind of each record."""
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = warc.write(read_table(spark, folder, "pages"), storage.scratch_root(spark), now)
    records = warc.read(spark, archives, with_data=False).where("last")
    return records.select(
        warc.key_of(F.col("record_id")).cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("refers_to").isNotNull(), warc.key_of(F.col("refers_to"))).cast("long").alias("refers_to"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents: at least three quarters of their five-word shingles in common."""
    return near_text.group(read_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among the embeddings of each label: a cosine of at least 0.98."""
    return near_vectors.group(read_table(spark, folder, "embeddings"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of all documents under a word model learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 1)
    return pitman_yor.score(docs, ~held_out).withColumn("held_out", held_out)


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, what they lose, and a digest of the codebooks, which are learned from all of them."""
    embeddings = read_table(spark, folder, "embeddings")
    books = vector_codes.fit(embeddings)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return vector_codes.with_label_errors(vector_codes.encode(embeddings, books)).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their strongest uncorrelated components, a row per component.

    ``deviation`` is NULL where a long can't hold it.
    """
    embeddings = read_table(spark, folder, "embeddings")
    model = whitening.fit(embeddings)
    shares = F.array(*map(F.lit, (model.variances / model.total_variance).tolist())).cast("array<double>")
    return whitening.transform(embeddings, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts of the three plain kinds, a digest of their places, and the places of all kinds."""

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    found = secret_scan.scan(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(places(of("assign", "access", "hex")), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
    )
