"""Area that zone outlines share, by laying them over each other.

The map is cut into flat bands and these into slabs, at each height where an
edge ends or two edges cross.  Within a slab no edges cross, so every zone is
a row of trapezoids between them, and what two zones share has an exact area:
its width at half height times its height.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .triangulate import outline_edges

# Height of a band in degrees.  Only edges of one band are checked for crossings.
BAND = 0.0005
# Shared areas below this, in square degrees, are rounding along common borders.
NO_AREA = 1e-12


def _x_at(edge: str, y: Column) -> Column:
    low, high = F.col(f"{edge}.x_lo"), F.col(f"{edge}.x_hi")
    return low + (y - F.col(f"{edge}.y_lo")) / (F.col(f"{edge}.y_hi") - F.col(f"{edge}.y_lo")) * (high - low)


def _crossings(edges: DataFrame) -> DataFrame:
    """Heights ``(band, y)`` at which two edges of a band cross."""
    one, two = (edges.select("band", F.struct("x_lo", "y_lo", "x_hi", "y_hi").alias(e)) for e in ("e", "f"))
    low = F.greatest("e.y_lo", "f.y_lo", F.col("band") * BAND)
    high = F.least("e.y_hi", "f.y_hi", (F.col("band") + 1) * BAND)
    side = lambda e: (F.least(f"{e}.x_lo", f"{e}.x_hi"), F.greatest(f"{e}.x_lo", f"{e}.x_hi"))
    (e_left, e_right), (f_left, f_right) = side("e"), side("f")
    met = one.join(two, "band").where((F.col("e") < F.col("f")) & (e_left <= f_right) & (f_left <= e_right) & (low < high))
    gaps = met.select("band", low.alias("low"), high.alias("high"), (_x_at("e", low) - _x_at("f", low)).alias("a"), (_x_at("e", high) - _x_at("f", high)).alias("b"))
    part = F.col("a") / (F.col("a") - F.col("b"))
    return gaps.where(F.signum("a") * F.signum("b") < 0).select("band", (F.col("low") + part * (F.col("high") - F.col("low"))).alias("y"))


def zone_spans(zones: DataFrame) -> DataFrame:
    """Each zone as trapezoids ``(LocationID, band, y, height, x_from, x_to)``, with x at half height.

    A point is in a zone if it is in any feature with its id, and in a feature
    if a line from it crosses the feature's edges an odd number of times.
    """
    banded = outline_edges(zones).join(zones.select("feature_id", "LocationID"), "feature_id").select(
        "*", F.explode(F.sequence(F.floor(F.col("y_lo") / BAND), F.floor(F.col("y_hi") / BAND))).alias("band")
    )
    edges = cut_lineage(banded)
    ends = edges.select("band", F.explode(F.array("y_lo", "y_hi", F.col("band") * BAND, (F.col("band") + 1) * BAND)).alias("y"))
    inside = ends.where(F.col("y").between(F.col("band") * BAND, (F.col("band") + 1) * BAND))
    heights = inside.union(_crossings(edges)).distinct()
    above = F.lead("y").over(Window.partitionBy("band").orderBy("y"))
    slabs = heights.withColumn("top", above).where("top is not null")

    middle = (F.col("y") + F.col("top")) / 2
    held = edges.select("band", "LocationID", "feature_id", F.struct("x_lo", "y_lo", "x_hi", "y_hi").alias("e"))
    cuts = held.join(slabs, "band").where((F.col("e.y_lo") < middle) & (middle < F.col("e.y_hi"))).select(
        "band", "y", (F.col("top") - F.col("y")).alias("height"), "LocationID", "feature_id", _x_at("e", middle).alias("x")
    )
    slab = ["band", "y", "LocationID"]
    odd = F.row_number().over(Window.partitionBy(*slab, "feature_id").orderBy("x")) % 2 == 1
    along = Window.partitionBy(*slab).orderBy("x")
    return (
        cuts.withColumn("step", F.when(odd, 1).otherwise(-1))
        .withColumns({"features": F.sum("step").over(along.rowsBetween(Window.unboundedPreceding, 0)), "x_to": F.lead("x").over(along)})
        .where("features > 0 and x_to > x")
        .select("LocationID", "band", "y", "height", F.col("x").alias("x_from"), "x_to")
    )


def shared_areas(zones: DataFrame) -> DataFrame:
    """Pairs of zones that share some area: ``zone_a < zone_b``, ``shared_area`` and its share of each zone.

    Areas are planar, in square degrees.  Zones that only touch aren't listed,
    nor are features without an outline; features with one id form one area.
    """
    spans = cut_lineage(zone_spans(zones))
    areas = spans.groupBy("LocationID").agg(F.sum((F.col("x_to") - F.col("x_from")) * F.col("height")).alias("area"))
    a = spans.select("band", "y", "height", F.col("LocationID").alias("zone_a"), F.col("x_from").alias("a_from"), F.col("x_to").alias("a_to"))
    b = spans.select("band", "y", F.col("LocationID").alias("zone_b"), F.col("x_from").alias("b_from"), F.col("x_to").alias("b_to"))
    width = F.least("a_to", "b_to") - F.greatest("a_from", "b_from")
    shared = (
        a.join(b, ["band", "y"]).where((F.col("zone_a") < F.col("zone_b")) & (width > 0))
        .groupBy("zone_a", "zone_b").agg(F.sum(width * F.col("height")).alias("shared_area"))
        .where(F.col("shared_area") > NO_AREA)
    )
    for side in ("a", "b"):
        own = areas.select(F.col("LocationID").alias(f"zone_{side}"), F.col("area").alias(f"area_{side}"))
        shared = shared.join(own, f"zone_{side}")
    return shared.select("zone_a", "zone_b", "shared_area", *((F.col("shared_area") / F.col(f"area_{s}")).alias(f"share_{s}") for s in "ab"))
