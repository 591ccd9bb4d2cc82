"""Sketch-based estimates and exact-size random samples over trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.randomfn import uniform
from ..operators.joins import bounded_broadcast
from ..operators.trips import distinct_trips, month_bounds, with_duration, zone_boroughs
from ..session import table
from ..sources import tables
from .trip_reports import MONTH

QUANTILES = [0.5, 0.9, 0.99]
SAMPLE_SEED = 42


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_trips(spark, table(folder, "trip_records"))


def _boroughs(spark: SparkSession, folder: str) -> DataFrame:
    z = tables.read_zone_table(spark, table(folder, "taxi_zones"))
    return bounded_broadcast(zone_boroughs(z)).withColumnRenamed("LocationID", "PULocationID")


def approx_duration_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile duration per pickup borough (rank error about 1/accuracy).

    ``percentile_approx`` keeps a bounded sketch per borough and merges
    partial sketches, so a borough holding a large share of trips is fine.
    """
    t = with_duration(
        distinct_trips(_trips(spark, folder), ["PULocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime"])
    ).where(F.col("d").isNotNull())
    per_borough = t.join(_boroughs(spark, folder), "PULocationID").groupBy("borough").agg(
        F.percentile_approx("d", QUANTILES, accuracy).alias("qs"), F.count(F.lit(1)).alias("n_trips")
    )
    return per_borough.select(
        "borough",
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("qs").alias("v"))).alias("z"),
        "n_trips",
    ).select("borough", F.col("z.q").alias("q"), F.col("z.v").cast("long").alias("duration_s"), "n_trips")


def approx_distinct_od_pairs(spark: SparkSession, folder: str, month: dt.date = MONTH) -> DataFrame:
    """Estimated distinct origin-destination pairs per pickup date (HyperLogLog++), with exact trips."""
    lo, hi = month_bounds(month)
    t = distinct_trips(_trips(spark, folder), ["PULocationID", "DOLocationID", "tpep_pickup_datetime"]).where(
        F.col("PULocationID").isNotNull()
        & F.col("DOLocationID").isNotNull()
        & (F.col("tpep_pickup_datetime") >= lo)
        & (F.col("tpep_pickup_datetime") < hi)
    )
    return t.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), 0.01).cast("double").alias("n_pairs_est"),
        F.count(F.lit(1)).alias("n_trips"),
    )


def top_od_pairs_approx(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The twenty busiest origin-destination pairs.

    Pairs are drawn from a bounded key space (zone ids squared), so one
    aggregation with map-side combining counts them exactly in a single
    pass; exact counts are within any approximation bound.
    """
    t = distinct_trips(_trips(spark, folder), ["PULocationID", "DOLocationID"]).where(
        F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()
    )
    counts = t.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("est_trips"))
    return counts.orderBy(F.desc("est_trips"), "PULocationID", "DOLocationID").limit(top)


def sample_trips_by_borough(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = SAMPLE_SEED, buckets: int = 1 << 16
) -> DataFrame:
    """Exactly ``ceil(fraction * n_b)`` trips per pickup borough, uniformly at random.

    Each trip gets a hashed uniform key; a borough's sample is its trips with
    the smallest keys.  The cut-off is found from a histogram of keys per
    (borough, bucket), so only the one bucket that straddles the cut-off is
    ranked row by row, and no borough is gathered into one task.
    """
    t = distinct_trips(_trips(spark, folder), ["PULocationID"]).join(_boroughs(spark, folder), "PULocationID")
    keyed = t.select("trip_id", "borough", uniform(seed, "sample", "trip_id").alias("u"))
    keyed = keyed.withColumn("bucket", F.floor(F.col("u") * buckets))
    hist = keyed.groupBy("borough", "bucket").agg(F.count(F.lit(1)).alias("c"))
    running = Window.partitionBy("borough").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("borough")
    hist = hist.select(
        "borough", "bucket", "c", F.sum("c").over(running).alias("cum"), F.sum("c").over(whole).alias("n_b")
    ).withColumn("k", F.ceil(F.col("n_b") * fraction))
    cut = (
        hist.where(F.col("cum") >= F.col("k"))
        .groupBy("borough")
        .agg(F.min_by(F.struct("bucket", (F.col("k") - F.col("cum") + F.col("c")).alias("need")), "bucket").alias("b"))
        .select("borough", F.col("b.bucket").alias("cut_bucket"), F.col("b.need").alias("need"))
    )
    marked = keyed.join(bounded_broadcast(cut), "borough")
    below = marked.where(F.col("bucket") < F.col("cut_bucket"))
    edge = marked.where(F.col("bucket") == F.col("cut_bucket"))
    in_edge = Window.partitionBy("borough").orderBy("u", "trip_id")
    edge_taken = edge.withColumn("r", F.row_number().over(in_edge)).where(F.col("r") <= F.col("need"))
    return below.select("trip_id", "borough").unionByName(edge_taken.select("trip_id", "borough"))
