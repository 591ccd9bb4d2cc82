"""From raw documents to training shards, one operator a stage.

Quality rules reject documents, near copies collapse to one, documents that
hold benchmark items go, sources are mixed to their target weights, and the
result is dealt into shards of equal size.  Each stage is written as Parquet
on shared storage and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstream.llm import benchmark_leaks, mixing, quality, sharding, simhash
from tripstream.llm.common import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    whole = docs.select(F.struct("*").alias("doc"), "text", "lang", "source")
    return quality.judge_quality(whole, carry=["doc"]).where("kept").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return benchmark_leaks.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned to their source's target."""
    return mixing.repeat_documents(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their ``shard`` and ``slot``."""
    return sharding.shard_records(docs, F.col("text"), F.octet_length(F.coalesce("text", F.lit(""))) + 1)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
