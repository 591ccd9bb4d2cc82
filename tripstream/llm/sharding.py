"""Balanced shards from sampled splitters.

Records are put in the order of a key.  A size-weighted sample of that order
gives quantile boundaries, the boundaries cut it into ranges, and ranges that
turn out too full are cut again.  Running sums inside the ranges then place
every record exactly, so shards differ by no more than one record's size.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstream.llm.common import stored, uniform

# Expected sampled keys per range; the whole sample goes to the driver.
SAMPLES_PER_RANGE = 64
# A range this many times fuller than the mean is cut again.
MOST_FILL = 4


def shard_records(records: DataFrame, key: Column, size: Column, shards: int = 16, ranges: int = 64) -> DataFrame:
    """Every input row with its ``shard`` and its ``slot`` in that shard.

    Rows with equal keys stay together unless a boundary falls among them.
    ``size`` is a positive weight.  Columns named ``shard`` or ``slot`` in the
    input are replaced; other columns, nulls and repeated rows pass through
    unchanged.  An empty input gives an empty result.
    """
    kept = [c for c in records.columns if c not in ("shard", "slot")]
    rows = stored(
        records.select(
            F.struct(*kept).alias("row"), size.cast("long").alias("size"), F.xxhash64(key).alias("key"),
            F.monotonically_increasing_id().alias("tie"),
        ).select("row", "size", "tie", _position(F.col("key"), F.col("tie")).alias("pos")),
        "shard-records",
    )
    order = rows.select("size", "tie", "pos")
    total = order.agg(F.sum("size")).first()[0] or 0
    bounds = _splitters(order, total, ranges)
    sizes = _range_sizes(order, bounds)
    while crowded := [r for r, (weight, n) in sizes.items() if n > 1 and weight > MOST_FILL * total / ranges]:
        inside = order.where(_range_of(F.col("pos"), bounds).isin(crowded))
        weight = sum(sizes[r][0] for r in crowded)
        finer = sorted({*bounds, *_splitters(inside, weight, 2 * -(-weight * ranges // total))})
        if finer == bounds:
            break
        bounds, sizes = finer, _range_sizes(order, finer)

    count = len(bounds) + 1
    first_byte = [0, *accumulate(sizes.get(r, (0, 0))[0] for r in range(count))]
    first_row = [0, *accumulate(sizes.get(r, (0, 0))[1] for r in range(count))]

    def placed(df: DataFrame) -> DataFrame:
        in_order = Window.partitionBy("range").orderBy("pos", "tie")
        ranged = df.withColumn("range", _range_of(F.col("pos"), bounds))
        return ranged.select(
            "*",
            (F.sum("size").over(in_order) - F.col("size") + _lookup(first_byte, "range")).alias("byte"),
            (F.row_number().over(in_order) - 1 + _lookup(first_row, "range")).alias("index"),
        )

    # A shard starts at the first record at or past its share of the bytes; only the range around that point is read.
    cut_range = {s: min(bisect_right(first_byte, s * total // shards) - 1, count - 1) for s in range(1, shards)}
    cuts = placed(order.where(_range_of(F.col("pos"), bounds).isin(sorted(set(cut_range.values())))))
    before = cuts.agg(*[
        F.count_if((F.col("range") == r) & (F.col("byte") * shards < s * total)).alias(str(s)) for s, r in cut_range.items()
    ]).first() if cut_range else {}
    starts = [0] + [first_row[r] + before[str(s)] for s, r in cut_range.items()]

    return placed(rows).withColumn("shard", _share(F.col("byte"), shards, total)).select(
        "row.*", F.col("shard").cast("int").alias("shard"), (F.col("index") - _lookup(starts, "shard")).alias("slot")
    )


def _share(byte: Column, shards: int, total: int) -> Column:
    """The shard whose share of all bytes holds position ``byte`` (whole-number arithmetic)."""
    reached = [F.when(byte * shards >= s * total, 1).otherwise(0) for s in range(1, shards)]
    return sum(reached, F.lit(0))


def _position(key: Column, tie: Column) -> Column:
    """Order by key; records with one key spread over the low half, so a boundary can fall among them."""
    return key.bitwiseAND(F.lit(-(1 << 32))).bitwiseOR(F.xxhash64(tie).bitwiseAND(F.lit((1 << 32) - 1)))


def _splitters(order: DataFrame, total: int, ranges: int) -> list[int]:
    """Quantile boundaries of a sample in which a record's chance grows with its size."""
    if total <= 0 or ranges < 2:
        return []
    chance = F.col("size") * float(ranges * SAMPLES_PER_RANGE) / float(total)
    drawn = order.where(uniform(F.lit(ranges), F.col("tie")) < chance).select("pos", F.greatest(chance, F.lit(1.0)).alias("weight"))
    sample = sorted(tuple(r) for r in drawn.collect())
    reached = list(accumulate(w for _, w in sample))
    steps = [reached[-1] * i / ranges for i in range(1, ranges)] if sample else []
    return sorted({sample[min(bisect_right(reached, s), len(sample) - 1)][0] for s in steps})


def _range_sizes(order: DataFrame, bounds: list[int]) -> dict[int, tuple[int, int]]:
    grouped = order.groupBy(_range_of(F.col("pos"), bounds).alias("range")).agg(F.sum("size"), F.count("*"))
    return {r[0]: (r[1], r[2]) for r in grouped.collect()}


def _range_of(pos: Column, bounds: list[int], base: int = 0) -> Column:
    """How many boundaries lie at or below ``pos``, by halving."""
    if not bounds:
        return F.lit(base)
    mid = len(bounds) // 2
    return F.when(pos < bounds[mid], _range_of(pos, bounds[:mid], base)).otherwise(
        _range_of(pos, bounds[mid + 1 :], base + mid + 1)
    )


def _lookup(values: list[int], index: str) -> Column:
    text = F.lit(",".join(map(str, values)))
    return F.get(F.split(text, ",").cast("array<bigint>"), F.col(index))
