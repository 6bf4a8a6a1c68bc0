"""Corpus queries over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_bpe import decode_bytes_bpe, encode_bytes_bpe
from .exact_dedup import exact_duplicates
from .language_id import fit_centroids, language_of
from .license_scan import scan_licenses
from .nearest import nearest_vectors
from .packing import pack_documents
from .repeats import repeated_passages
from .sharding import shard_by_bytes
from .simhash import simhash_duplicates
from .warc import archive_pages
from .word_bpe import count_tokens


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the copy that stays for its text, the number of copies and the text's digest."""
    return exact_duplicates(_table(spark, sf_dir, "documents"))


def byte_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 16 shards of near-equal bytes, for even training readers."""
    placed = shard_by_bytes(_table(spark, sf_dir, "documents").select("doc_id", "text"), shards=16)
    crc = F.crc32(F.coalesce(F.col("row.text"), F.lit("")))
    return placed.select("row.doc_id", "size", crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the number and digest of its byte-level BPE ids, and the digest of their decoding."""
    ranks = _vocabulary("byte_bpe_50k.tiktoken")
    decoded = decode_bytes_bpe(encode_bytes_bpe(_table(spark, sf_dir, "documents"), ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it is over a context of 2048 tokens."""
    counts = count_tokens(_table(spark, sf_dir, "documents"), _vocabulary("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document and its place in training sequences of 4096 tokens."""
    return pack_documents(_table(spark, sf_dir, "documents"), _vocabulary("word_bpe_49k.json"), capacity=4096)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint in hex and the smallest doc_id among its near-duplicates."""
    found = simhash_duplicates(_table(spark, sf_dir, "documents"), shingle_words=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the language predicted from its text, learned from three quarters of the documents."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = language_of(F.col("text"), fit_centroids(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per page: the size and SHA-1 of its payload and its record's type, as read back from archives."""

    def page(urn: str) -> Column:
        return F.when(F.col(urn).startswith("urn:page:"), F.substring(urn, 10, 20).cast("long"))

    records = archive_pages(_table(spark, sf_dir, "pages"))
    digest = F.coalesce(F.sha1("payload"), F.col("payload_digest"))
    return records.select(
        page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth embedding."""
    vectors = _table(spark, sf_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), count=20)


def passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of at least 50 words that an earlier document also has, exactly or nearly."""
    return repeated_passages(_table(spark, sf_dir, "documents"), least_words=50, similarity=0.8)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the licences it names or quotes, where the plain phrases stand, and the share of such words."""
    found = scan_licenses(_table(spark, sf_dir, "documents"))
    base = F.filter("matches", lambda m: m["base"])
    places = F.transform(base, lambda m: m["first_word"].cast("long"))

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("matches")).alias("labels"), F.col("share").alias("score"),
    )
