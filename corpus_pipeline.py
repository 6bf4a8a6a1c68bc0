"""Prepares a corpus for training: from raw documents to packed sequences of tokens.

Each stage takes what the one before it kept. `run` writes every stage's result to the shared folder
and reads it back, so that a lost executor never costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.exact_dedup import exact_duplicates
from rillet.llm.language_id import fit_centroids, language_of
from rillet.llm.packing import pack_documents
from rillet.llm.repeats import remove_passages, repeated_passages
from rillet.llm.simhash import simhash_duplicates
from rillet.plans.stored import stored


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` without the ids of `dropped`. Stored first, a short list of ids is joined without moving texts."""
    return docs.join(stored(dropped.select("doc_id"), "dropped"), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text is near a language learned from the labelled ones; blank texts go."""
    return docs.where(language_of(F.col("text"), fit_centroids(docs))["accepted"])


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the largest doc_id, for each text."""
    return without(docs, exact_duplicates(docs).where(~F.col("kept")))


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest doc_id, for each group of near-duplicates."""
    return without(docs, simhash_duplicates(docs, shingle_words=3, distance=3).where("doc_id <> component_id"))


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document also has; documents that consist of them go."""
    cleaned = remove_passages(docs, stored(repeated_passages(docs, least_words=50, similarity=0.8), "passages"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), capacity=4096)


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_fingerprints),
    ("repeated passages", distinct_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder; returns every piece's place in a sequence."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
