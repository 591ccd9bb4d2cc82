"""Keyed upserts into a table kept as successive snapshot folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import list_names


def upsert(current: DataFrame | None, delivery: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``current`` whose key is not delivered, plus one delivered row per key.

    A delivered key replaces the stored row (update in place); a new key is
    inserted.  Re-running the same delivery gives the same table.
    """
    fresh = delivery.dropDuplicates(key)
    if current is None:
        return fresh
    return current.join(fresh.select(*key), key, "left_anti").unionByName(fresh)


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Finished snapshots; one whose write failed has no success marker and is written again by the next merge."""
    found = [n for n in list_names(spark, path) if n.startswith("v=") and n[2:].isdigit()]
    return sorted(int(n[2:]) for n in found if "_SUCCESS" in list_names(spark, f"{path}/{n}"))


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest snapshot of a keyed table, or None when it has none yet."""
    versions = _versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(f"{path}/v={versions[-1]}")


def merge_into(spark: SparkSession, path: str, delivery: DataFrame, key: list[str]) -> DataFrame:
    """Upsert a delivery into the keyed table at ``path`` and return the new snapshot.

    The new snapshot is written beside the old one, so readers never see a
    half-written table and a failed merge leaves the previous version intact.
    """
    versions = _versions(spark, path)
    current = read_latest(spark, path)
    nxt = (versions[-1] + 1) if versions else 1
    upsert(current, delivery.select(*(current.columns if current is not None else delivery.columns)), key).write.mode(
        "overwrite"
    ).parquet(f"{path}/v={nxt}")
    return spark.read.parquet(f"{path}/v={nxt}")
