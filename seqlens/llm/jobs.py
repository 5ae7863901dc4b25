"""The corpus operators applied to stored tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlens.llm import (
    bpe,
    chunks,
    contamination,
    hard_negatives,
    importance,
    languages,
    licenses,
    near_duplicates,
    neighbours,
    overlap_join,
    quality,
    repeats,
    toxicity,
)
from seqlens.operators.ranking import pin
from seqlens.sources.tables import read_table


def fold(doc_id: str | Column, folds: int) -> Column:
    """A stable fold number of a document, from the checksum of its id as text."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % folds


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; token count and digests of ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, tokenizer_path()).select("doc_id", "token_ids")
    return bpe.decode(encoded, tokenizer_path()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on labelled documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 4) != 2)
    return toxicity.score(docs, toxicity.fit(docs, labels)).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, verbatim or edited."""
    return contamination.contaminated(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every byte of the documents that lies in a 100-byte string which starts earlier."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = repeats.remove_repeats(docs, keep_characters=False)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def remove_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut content-defined chunks of the documents that occur earlier in the collection."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = chunks.remove_repeated_chunks(docs)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), "spans", F.sha2("text", 256).alias("kept_sha256"))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the documents, by SPDX identifier."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"), licenses.notice_catalog(spark))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by profiles of the documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 5) == 0
    prototypes = languages.fit(docs.where(~held_out))
    return languages.identify(docs.select("doc_id", "text"), prototypes).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model fitted on labelled documents outside the held-out fold."""
    measured = pin(quality.measure(read_table(spark, data_dir, "documents")))
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    scored = quality.score(measured, quality.fit(measured, labels)).withColumnRenamed("id", "doc_id")
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth embedding."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh one counts under the next label."""
    rows = read_table(spark, data_dir, "embeddings")
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(rows.withColumn("label", shifted), F.col("id") % 50 == 0)


def link_overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 in a hundred of their four-word shingles."""
    return overlap_join.link_overlapping(read_table(spark, data_dir, "documents"))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of all documents by their likeness to the benchmark texts, and the twentieth that is drawn by them."""
    return importance.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
