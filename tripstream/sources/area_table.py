"""A ping table laid out by place, for questions about a small area over all dates.

Rows are ordered along a curve that fills the map: the bits of latitude and
longitude alternate, so positions near each other mostly get near keys.  Files
and their row groups then cover small areas, and a query for a box skips those
whose coordinates lie outside it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.grid import on_map
from .schemas import PING_COLUMNS, PING_SCHEMA

# About 64 MB of Parquet. Each file is sorted by one task, so this also bounds a task's memory, however large the table is.
ROWS_PER_FILE = 2_000_000
ROW_GROUP_BYTES = 8 * 1024 * 1024
# A page is the smallest part of a column that a query can skip.
PAGE_ROWS = 2_000
# Steps of the curve in each direction: 2^26 of them are less than a metre wide.
CURVE_BITS = 26
# Shifts and masks that spread the bits of a 32-bit number over every other place of 64 bits.
SPREAD = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def curve_key(lat: Column, lon: Column) -> Column:
    """Place of a position on the curve; -1 for positions that aren't on the map."""

    def spread(share: Column) -> Column:
        bits = F.least(F.floor(share * (1 << CURVE_BITS)), F.lit((1 << CURVE_BITS) - 1)).cast("long")
        for shift, mask in SPREAD:
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits

    key = spread((lat + 90.0) / 180.0).bitwiseOR(F.shiftleft(spread((lon + 180.0) / 360.0), 1))
    return F.when(on_map(lat, lon), key).otherwise(F.lit(-1))


def write_by_area(pings: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Write all rows to a new table at ``path``, ordered by place.

    Rows of one spot are spread by a hash, so a crowded one fills several files.
    """
    files = max(1, math.ceil(pings.count() / ROWS_PER_FILE))
    keyed = pings.select(*PING_COLUMNS, curve_key(F.col("lat"), F.col("lon")).alias("_key"))
    (
        keyed.repartitionByRange(files, "_key", F.xxhash64("trip_id", "seq"))
        .sortWithinPartitions("_key")
        .drop("_key")
        .write.option("parquet.block.size", row_group_bytes)
        .option("parquet.page.row.count.limit", PAGE_ROWS)
        .parquet(path)
    )


def pings_in_box(spark: SparkSession, path: str, lon: tuple[float, float], lat: tuple[float, float]) -> DataFrame:
    """Stored rows within the ranges of longitude and latitude, edges included."""
    stored = spark.read.schema(PING_SCHEMA).parquet(path)
    return stored.where(F.col("lon").between(*lon) & F.col("lat").between(*lat))
