"""Which vehicles are close to each other in space and time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_M, haversine_m
from ..functions.grid import cells_within, home_cell, on_map
from ..session import run_dir

# The first circle that is searched for free vehicles, and how much wider each further one is.
FIRST_RADIUS_M = 50.0
WIDER = 8


def trips_together(pings: DataFrame, radius_m: float = 50.0, least_seconds: int = 60) -> DataFrame:
    """Pairs of trips with positions within ``radius_m`` of each other in at least ``least_seconds`` seconds.

    Returns ``trip_a < trip_b``, ``n_seconds`` (different seconds, in a row or
    not) and the first and last of them.  Positions off the map are ignored, and
    repeated ones add nothing.

    Positions are joined on second and cell, so only those nearby meet.  What a
    pair shares of a minute is kept as 60 bits before anything is shuffled.
    """
    lat, lon = F.col("lat"), F.col("lon")
    seen = pings.where(on_map(lat, lon)).select("trip_id", F.unix_seconds("timestamp").alias("second"), "lat", "lon")
    home = seen.select("second", home_cell(lat, lon, radius_m).alias("cell"), F.col("trip_id").alias("trip_a"), lat.alias("lat_a"), lon.alias("lon_a"))
    around = seen.select("second", F.explode(cells_within(lat, lon, radius_m)).alias("cell"), F.col("trip_id").alias("trip_b"), "lat", "lon")
    near = home.join(around, ["second", "cell"]).where((F.col("trip_a") < F.col("trip_b")) & (haversine_m("lon_a", "lat_a", "lon", "lat") <= radius_m))
    second = F.col("second")
    minutes = near.groupBy("trip_a", "trip_b", F.floor(second / 60).alias("minute")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(pmod(second, 60)))")).alias("seconds"), F.min(second).alias("first"), F.max(second).alias("last")
    )
    pairs = minutes.groupBy("trip_a", "trip_b").agg(
        F.sum(F.bit_count("seconds")).alias("n_seconds"),
        F.timestamp_seconds(F.min("first")).alias("first_second"),
        F.timestamp_seconds(F.max("last")).alias("last_second"),
    )
    return pairs.where(F.col("n_seconds") >= least_seconds)


def trip_ends(pings: DataFrame) -> DataFrame:
    """Each trip's first and last position on the map, as ``start`` and ``end`` with time and place.

    Of several rows with the first or last ``seq``, the earliest counts, then the
    one with the smallest latitude and longitude.
    """
    place = (F.col("timestamp").alias("at"), "lat", "lon")
    return (
        pings.where(on_map(F.col("lat"), F.col("lon")))
        .groupBy("trip_id")
        .agg(F.min(F.struct("seq", *place)).alias("start"), F.min(F.struct((-F.col("seq")).alias("seq"), *place)).alias("end"))
    )


def nearest_free(trips: DataFrame, count: int = 3, free_seconds: int = 3600) -> DataFrame:
    """The ``count`` nearest vehicles for the start of each trip of ``trip_ends``.

    A vehicle is free where its trip ended, for ``free_seconds`` from then on.
    Returns ``trip_id``, ``rank`` from 1, ``vehicle_trip_id`` and ``distance_m``;
    ties go to the smaller id.  A trip without candidates has no row.

    The search goes in circles, each wider than the last.  A trip is done once
    enough vehicles lie within its circle, as none outside can be nearer, so
    busy places are settled by small circles and only remote trips need wide ones.
    """
    spark, span = trips.sparkSession, free_seconds * 1_000_000
    folder = run_dir(spark, "nearest-free")
    trips.write.parquet(f"{folder}/trips")
    ends = spark.read.parquet(f"{folder}/trips")
    asked = ends.select("trip_id", F.unix_micros("start.at").alias("start"), F.col("start.lat").alias("lat"), F.col("start.lon").alias("lon"))
    free = ends.select(
        F.col("trip_id").alias("vehicle_trip_id"), F.unix_micros("end.at").alias("end"), F.col("end.lat").alias("end_lat"), F.col("end.lon").alias("end_lon")
    )
    # A vehicle that is free from one time slot into the next stands in both.
    slot = F.floor(F.col("end") / span)
    free = free.select("*", F.explode(F.array(slot, slot + 1)).alias("slot"))
    best = Window.partitionBy("trip_id").orderBy("distance_m", "vehicle_trip_id")
    parts, radius, widest = [], FIRST_RADIUS_M, math.pi * EARTH_RADIUS_M
    while True:
        last = radius >= widest
        around = asked.select("*", F.floor(F.col("start") / span).alias("slot"), F.explode(cells_within(F.col("lat"), F.col("lon"), radius)).alias("cell"))
        found = (
            around.join(free.withColumn("cell", home_cell(F.col("end_lat"), F.col("end_lon"), radius)), ["slot", "cell"])
            .where((F.col("vehicle_trip_id") != F.col("trip_id")) & (F.col("end") < F.col("start")) & (F.col("start") <= F.col("end") + span))
            .select("trip_id", "vehicle_trip_id", haversine_m("lon", "lat", "end_lon", "end_lat").alias("distance_m"))
            .withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= count)
        )
        if not last:
            enough = found.where((F.col("rank") == count) & (F.col("distance_m") <= radius)).select("trip_id")
            found = found.join(enough, "trip_id", "left_semi")
        path = f"{folder}/circle-{len(parts)}"
        found.select("trip_id", "rank", "vehicle_trip_id", "distance_m").write.parquet(path)
        parts.append(path)
        asked = asked.join(spark.read.parquet(path).select("trip_id").distinct(), "trip_id", "left_anti")
        if last or asked.isEmpty():
            return spark.read.parquet(*parts)
        radius = min(radius * WIDER, widest)
