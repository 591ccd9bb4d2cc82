"""Mixing sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstream.llm.common import stored, uniform, words
from tripstream.operators.joins import bounded_broadcast

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def mixing_rates(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Per source its ``source_size``, ``target`` and repetition ``rate``.

    ``sized`` has ``source`` and ``size``.  Sources take the weights in turn,
    in code-point order with null last, and share the total size by weight.
    No target exceeds ``most`` times its source; what is over goes to the
    others by weight.  Sources without words get target and rate 0.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = stored(
        totals.orderBy(F.asc_nulls_last("source")).withColumn("id", F.monotonically_increasing_id()), "mixing-sources"
    )
    # Ids count up within each sorted partition, so a rank is the id's low part plus the sources in earlier partitions.
    part, within = F.shiftright("id", 33), F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = sorted((r[0], r[1]) for r in in_order.groupBy(part).count().collect())
    earlier, start = F.lit(0), 0
    for p, n in sizes:
        earlier, start = F.when(part == p, F.lit(start)).otherwise(earlier), start + n
    turn = F.get(F.lit(list(weights)), ((within + earlier) % len(weights)).cast("int"))
    weighed = in_order.select("source", "source_size", turn.cast("double").alias("weight"))

    limit = F.col("source_size") * float(most)
    level, settled = 0.0, False
    while not settled:
        capped = F.col("weight") * F.lit(level) >= limit
        sums = weighed.agg(
            F.sum(F.col("source_size").cast("double")), F.sum(F.when(capped, limit)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        raised = ((sums[0] or 0.0) - (sums[1] or 0.0)) / sums[2] if sums[2] else level
        settled, level = raised <= level, max(level, raised)
    target = F.least(F.col("weight") * F.lit(level), limit)
    rate = F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(F.lit(0.0))
    return weighed.select("source", "source_size", target.alias("target"), rate.alias("rate"))


def copies_to_take(rate: Column, seed: int, *identity: Column) -> Column:
    """The whole part of the rate, plus one copy with the remaining fraction as its chance."""
    extra = uniform(F.lit(seed), *identity) < rate - F.floor(rate)
    return F.floor(rate) + F.when(extra, 1).otherwise(0)


def mixed(docs: DataFrame, size: Column, identity: list[Column], seed: int = 1) -> DataFrame:
    """Every document with ``size``, ``source_size``, ``target`` and the ``copies`` the mix takes.

    The draw depends on the seed and ``identity`` only, so reruns agree and
    rows with the same identity share their fate.  A null source is a source
    of its own.  Input columns with the names of the new ones are replaced.
    """
    new = ("size", "source_size", "target", "copies")
    kept = [c for c in docs.columns if c not in new]
    rows = docs.select(F.struct(*kept).alias("row"), F.col("source").alias("own"), size.alias("size"), F.xxhash64(*identity).alias("draw"))
    rates = bounded_broadcast(stored(mixing_rates(rows.select(F.col("own").alias("source"), "size")), "mixing-rates"))
    joined = rows.join(rates, rows["own"].eqNullSafe(rates["source"]))
    return joined.select(
        "row.*", "size", "source_size", "target", copies_to_take(F.col("rate"), seed, F.col("draw")).alias("copies")
    )


def repeat_documents(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, with its own columns."""
    taken = mixed(docs.select(F.struct(*docs.columns).alias("doc"), "source"), word_count(F.col("doc.text")), [F.col("doc.doc_id"), F.col("doc.text")], seed)
    again = taken.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return again.select("doc.*")
