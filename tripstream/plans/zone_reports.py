"""Jobs over zone outlines: quality flags, bounds and centroids, and point-in-zone joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geo import outline_area, parse_geojson_outline, ring_signed_area2
from ..functions.timefn import duration_seconds, floor_to_hour
from ..operators.enrich import zone_features
from ..operators.joins import bounded_broadcast
from ..operators.overlay import shared_areas
from ..operators.spatial import with_containing_features
from ..operators.trajectory import ping_count
from ..operators.trips import distinct_trips
from ..session import table
from ..sources import tables


def _zone_table(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_zone_table(spark, table(folder, "taxi_zones"))


def zone_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone row: outline type, parts, rings, vertices, area and the first problem found."""
    z = _zone_table(spark, folder)
    outline = parse_geojson_outline("geometry")
    gtype = F.when(outline.isNotNull(), F.get_json_object("geometry", "$.type"))
    parsed = z.select(
        "LocationID", "zone", gtype.alias("geometry_type"), outline.alias("g"),
        F.count(F.lit(1)).over(Window.partitionBy("LocationID")).alias("n_features"),
    )
    has = F.col("geometry_type").isNotNull()
    n_rings = F.aggregate(F.transform("g", lambda p: F.size(p)), F.lit(0), lambda a, b: a + b)
    n_vertices = F.aggregate(
        F.transform("g", lambda p: F.aggregate(F.transform(p, lambda r: F.size(r)), F.lit(0), lambda a, b: a + b)),
        F.lit(0),
        lambda a, b: a + b,
    )
    area = F.when(has, outline_area("g"))
    out = parsed.select(
        "LocationID", "zone", F.col("n_features").cast("long"), "geometry_type",
        F.when(has, F.size("g")).alias("n_parts"),
        F.when(has, n_rings).alias("n_rings"),
        F.when(has, n_vertices).alias("n_vertices"),
        area.alias("area"),
    )
    problem = (
        F.when(F.col("geometry_type").isNull(), "no_geometry")
        .when(F.col("area") == 0, "zero_area")
        .when(F.col("n_features") > 1, "repeated_id")
    )
    return out.withColumn("problem", problem)


def zone_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box, area and area-weighted centroid of every parseable zone outline."""
    z = _zone_table(spark, folder).select("LocationID", "zone", parse_geojson_outline("geometry").alias("g"))
    z = z.where(F.col("g").isNotNull())
    verts = F.flatten(F.flatten("g"))
    # Centroids are measured from the first vertex, as sums over whole coordinates lose digits.
    origin = F.get(verts, 0)
    near = lambda v: F.struct((v["x"] - origin["x"]).alias("x"), (v["y"] - origin["y"]).alias("y"))
    local = F.transform("g", lambda p: F.transform(p, lambda r: F.transform(r, near)))
    xs, ys = F.transform(verts, lambda v: v["x"]), F.transform(verts, lambda v: v["y"])

    def ring_moment(r, axis):
        n = F.size(r)
        idx = F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0)))

        def term(acc, i):
            a, b = F.element_at(r, i + 1), F.element_at(r, i + 2)
            cross = a["x"] * b["y"] - b["x"] * a["y"]
            return acc + (a[axis] + b[axis]) * cross

        return F.when(n >= 2, F.aggregate(idx, F.lit(0.0), term)).otherwise(F.lit(0.0))

    def poly_parts(p):
        # Orient each ring: the outer ring counts positive, holes negative.
        def ring_stats(r, i):
            s2 = ring_signed_area2(r)
            sign = F.when(i == 0, F.signum(s2)).otherwise(-F.signum(s2))
            return F.struct(
                (sign * s2 / 2).alias("a"),
                (sign * ring_moment(r, "x") / 6).alias("mx"),
                (sign * ring_moment(r, "y") / 6).alias("my"),
            )

        return F.transform(p, ring_stats)

    parts = F.flatten(F.transform("local", poly_parts))
    tot = F.aggregate(parts, F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my")),
                      lambda acc, s: F.struct((acc["a"] + s["a"]).alias("a"), (acc["mx"] + s["mx"]).alias("mx"), (acc["my"] + s["my"]).alias("my")))
    out = z.withColumn("local", local).select(
        "LocationID", "zone", origin.alias("origin"),
        F.array_min(xs).alias("min_lon"), F.array_max(xs).alias("max_lon"),
        F.array_min(ys).alias("min_lat"), F.array_max(ys).alias("max_lat"),
        outline_area("g").alias("area"), tot.alias("m"),
    )
    return out.select(
        "LocationID", "zone", "min_lon", "max_lon", "min_lat", "max_lat", "area",
        F.when(F.col("area") != 0, F.col("origin.x") + F.col("m.mx") / F.col("m.a")).alias("centroid_lon"),
        F.when(F.col("area") != 0, F.col("origin.y") + F.col("m.my") / F.col("m.a")).alias("centroid_lat"),
    )


def zone_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Zones whose outlines overlap, as positions there count in both, and how much area they share."""
    return shared_areas(zone_features(_zone_table(spark, folder)))


def _zone_names(zones: DataFrame) -> DataFrame:
    return bounded_broadcast(zones.select("feature_id", "LocationID", "zone"))


def ping_zone_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored ping with each zone feature containing it; NULL zone when none does."""
    zones = zone_features(_zone_table(spark, folder))
    pings = tables.read_pings(spark, table(folder, "gps_pings")).select("trip_id", "seq", "timestamp", "lon", "lat")
    matched = with_containing_features(pings, zones.select("feature_id", "geometry"))
    rows = matched.select("trip_id", "seq", "timestamp", F.explode_outer("feature_ids").alias("feature_id"))
    return rows.join(_zone_names(zones), "feature_id", "left").select("trip_id", "seq", "timestamp", "LocationID", "zone")


def zone_occupancy_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trips and pings inside each zone per UTC hour."""
    zones = zone_features(_zone_table(spark, folder))
    pings = tables.read_pings(spark, table(folder, "gps_pings")).select("trip_id", "timestamp", "lon", "lat")
    matched = with_containing_features(pings, zones.select("feature_id", "geometry"))
    rows = matched.select("trip_id", "timestamp", F.explode("feature_ids").alias("feature_id"))
    return (
        rows.join(_zone_names(zones), "feature_id")
        .groupBy("LocationID", floor_to_hour("timestamp").alias("hour_start"))
        .agg(F.count_distinct("trip_id").alias("n_trips"), F.count(F.lit(1)).alias("n_pings"))
    )


def ping_dwell_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds each trip spends inside each zone; repeated pings count once."""
    zones = zone_features(_zone_table(spark, folder))
    pings = tables.read_pings(spark, table(folder, "gps_pings")).select("trip_id", "seq", "lon", "lat")
    matched = with_containing_features(pings, zones.select("feature_id", "geometry"))
    rows = matched.select("trip_id", "seq", F.explode("feature_ids").alias("feature_id"))
    return (
        rows.join(_zone_names(zones), "feature_id")
        .groupBy("trip_id", "LocationID")
        .agg(F.count_distinct("seq").alias("dwell_seconds"))
    )


def _stored_ends(pings: DataFrame) -> DataFrame:
    """Per trip: its pings, last second, and positions ``p`` at the first and ``q`` at the last second.

    A position is NULL when the trip's pings of that second disagree.
    """
    at_start = F.when(F.col("seq") == 0, F.struct("lon", "lat"))
    ends = pings.groupBy("trip_id").agg(
        F.count("*").alias("n_pings"),
        F.min(at_start).alias("p"), F.max(at_start).alias("p_max"),
        F.max(F.struct("seq", "lon", "lat")).alias("q"),
        F.max(F.struct("seq", (-F.col("lon")).alias("lon"), (-F.col("lat")).alias("lat"))).alias("q_min"),
    )
    agree = (F.col("q.lon") == -F.col("q_min.lon")) & (F.col("q.lat") == -F.col("q_min.lat"))
    return ends.select(
        "trip_id", "n_pings", F.col("q.seq").alias("last"),
        F.when(F.col("p") == F.col("p_max"), F.col("p")).alias("p"), F.when(agree, F.struct("q.lon", "q.lat")).alias("q"),
    )


def trip_ping_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip's stored pings against its record: their number, and whether it starts and ends in its zones.

    The drop-off point lies one second beyond the last ping on the trip's
    straight line.  A trip without a record has no expected count; a check is
    NULL when the point or the zone's outline is missing.
    """
    zones = zone_features(_zone_table(spark, folder))
    pings = tables.read_pings(spark, table(folder, "gps_pings")).select("trip_id", "seq", "lon", "lat")
    records = distinct_trips(
        tables.read_trips(spark, table(folder, "ping_trips")),
        ["trip_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"],
    ).withColumn("d", duration_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime")).withColumn("recorded", F.lit(True))
    per_zone = zones.groupBy("LocationID").agg(
        F.count("*").alias("features"), F.collect_list(F.when(F.col("geometry").isNotNull(), F.col("feature_id"))).alias("outlines")
    )
    trips = records.join(_stored_ends(pings), "trip_id", "full")
    for side in ("PU", "DO"):
        dim = per_zone.select(F.col("LocationID").alias(f"{side}LocationID"), F.col("features").alias(f"{side}_features"), F.col("outlines").alias(f"{side}_outlines"))
        trips = trips.join(bounded_broadcast(dim), f"{side}LocationID", "left")

    last = F.col("last")
    beyond = lambda axis: F.col(f"p.{axis}") + (F.col(f"q.{axis}") - F.col(f"p.{axis}")) * (last + 1) / last
    at_end = (last == 0) & F.coalesce(F.col("d") == 0, F.lit(False))
    placed = trips.select(
        "*",
        *[F.when(~at_end, F.col(f"p.{a}")).alias(f"start_{a}") for a in ("lon", "lat")],
        *[F.when(last > 0, beyond(a)).when(at_end, F.col(f"p.{a}")).alias(f"end_{a}") for a in ("lon", "lat")],
    )
    shapes = zones.select("feature_id", "geometry")
    for point, side in (("start", "PU"), ("end", "DO")):
        found = with_containing_features(placed, shapes, f"{point}_lon", f"{point}_lat")
        known = F.col(f"{point}_lon").isNotNull() & (F.size(f"{side}_outlines") > 0)
        inside = F.size(F.array_intersect("feature_ids", f"{side}_outlines")) > 0
        placed = found.withColumn(f"{point}_in_zone", F.when(known, inside)).drop("feature_ids")
    features = F.coalesce("PU_features", F.lit(0)) * F.coalesce("DO_features", F.lit(0))
    return placed.select(
        "trip_id", F.when(F.col("recorded"), ping_count("d") * features).cast("long").alias("expected_pings"),
        F.coalesce("n_pings", F.lit(0)).cast("long").alias("n_pings"), "start_in_zone", "end_in_zone",
    )
