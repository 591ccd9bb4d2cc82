"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstream.session import run_dir, table

# A word is a run of characters other than the space and the ASCII controls 9 to 13.
SPACE_RUN = r"[\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table(folder, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and read it back.

    What follows starts from committed files, so a lost executor costs a
    re-read and row ids assigned before the write stay as they are.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def uniform(*seed: Column) -> Column:
    """A repeatable draw from [0, 1) for the given seed columns."""
    return F.xxhash64(*seed).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
