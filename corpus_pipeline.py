"""Prepare a training corpus: filter, de-duplicate, decontaminate and tokenise documents.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  ``run``
writes every stage's result as Parquet in the session's shared checkpoint
folder and hands it to the next, so a stage reads exactly what the one before
it kept, and a lost executor costs only the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlens.llm import bpe, contamination, near_duplicates, repeats, toxicity
from seqlens.llm.jobs import fold, tokenizer_path
from seqlens.operators.ranking import pin
from seqlens.sources.tables import read_table

TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose toxicity is at least ``TOXIC``."""
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 4) != 2)
    scored = toxicity.score(docs, toxicity.fit(docs, labels), out="_toxicity")
    return scored.where(F.col("_toxicity") < TOXIC).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near duplicates."""
    extra = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 100 bytes and more that occur earlier, and count the characters anew."""
    left = repeats.remove_repeats(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage, verbatim or edited."""
    found = contamination.contaminated(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of what is left, beside the documents' other columns."""
    encoded = bpe.encode(docs, tokenizer_path()).drop("text")
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("contamination", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = pin(stage(spark, docs, data_dir))
    return docs
