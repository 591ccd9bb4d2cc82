"""Corpus jobs over a table folder with ``documents``, ``pages``, ``benchmark`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstream.llm import benchmark_leaks as leaks
from tripstream.llm import (
    chunk_dedup,
    language_model,
    license_scan,
    mixing,
    quality,
    sharding,
    simhash,
    suffix_dedup,
    token_links,
    url_lists,
    vector_forest,
    whitening,
)
from tripstream.llm.common import read_table

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return quality.judge_quality(docs, carry=["doc_id", "lang", "source"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance", "lang", "source"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near equal bytes, equal texts side by side."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key"))
    placed = sharding.shard_records(sized, F.col("key"), F.col("size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    judged = url_lists.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    docs = read_table(spark, folder, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"))
    taken = mixing.mixed(sized, F.col("size"), [F.col("doc_id"), F.col("text_hash")])
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    grouped = simhash.group_near_copies(docs, F.col("doc_id"), ["doc_id"])
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, and which."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = leaks.find_leaks(docs, read_table(spark, folder, "benchmark"), F.struct("doc_id"))
    return found.select("key.doc_id", "item_id", "covered", "consistent")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a word model of the training documents."""
    return language_model.score_texts(read_table(spark, folder, "documents").select("doc_id", "text"))


def first_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that are left once text of earlier documents is removed."""
    cut = suffix_dedup.without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return cut.select(
        "doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that an earlier document has too."""
    return chunk_dedup.repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in documents, with matched coverage and place."""
    return license_scan.find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))


def near_copy_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with their number of near copies, and which of each group to keep."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return vector_forest.link_near(vectors, cosine=0.9).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer align in every document.

    ``tokenizers`` is the folder with the two vocabulary files; it defaults to
    the environment variable TOKENIZER_DIR.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("key"), "text")
    linked = token_links.link_tokens(docs, os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model"))
    return linked.withColumnsRenamed({"key": "doc_id", "groups": "groups_sha256"})


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings on their 32 leading components, each scaled to variance one.

    Entries are taken as whole 64ths, moved up by a million, so sums over the
    table are exact.  Vectors with null or non-finite entries are left out.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    vectors = read_table(spark, folder, "embeddings").where(finite)
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    return whitening.whiten(vectors.select(F.col("vec_id").alias("key"), x.alias("x")), count=32).withColumnRenamed("key", "vec_id")
