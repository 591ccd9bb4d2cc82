"""Point-in-outline matching as an equi-join on a latitude-band grid.

Every outline edge is copied into each horizontal band its height range
touches.  A point in band ``b`` can only be inside a feature if it lies
between the leftmost and rightmost of that feature's band-``b`` edges, and it
is inside exactly when a leftward ray crosses an odd number of those edges
(the even-odd rule, so holes are outside).  Points join the band index on
``(band, x-cell)`` and evaluate the crossing count on the few edges of that
feature and band, so the work per point stays bounded however many vertices
the outline has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import bounded_broadcast
from .triangulate import outline_edges

BAND = 0.002  # degrees of latitude per band
CELL = 0.01  # degrees of longitude per lookup cell


def band_index(zones: DataFrame, band: float = BAND, cell: float = CELL) -> DataFrame:
    """``(band, cell_x) -> candidates``: the features whose band edges span that cell, with those edges."""
    edges = outline_edges(zones)
    banded = edges.select(
        "*",
        F.explode(F.sequence(F.floor(F.col("y_lo") / band), F.floor(F.col("y_hi") / band))).alias("band"),
    )
    per_band = banded.groupBy("feature_id", "band").agg(
        F.collect_list(F.struct("x_lo", "y_lo", "x_hi", "y_hi")).alias("edges"),
        F.min(F.least("x_lo", "x_hi")).alias("x_min"),
        F.max(F.greatest("x_lo", "x_hi")).alias("x_max"),
    )
    per_cell = per_band.select(
        "band",
        F.explode(F.sequence(F.floor(F.col("x_min") / cell), F.floor(F.col("x_max") / cell))).alias("cell_x"),
        "feature_id",
        "edges",
    )
    return per_cell.groupBy("band", "cell_x").agg(F.collect_list(F.struct("feature_id", "edges")).alias("candidates"))


def crossings_odd(edges, px, py) -> F.Column:
    """True when a leftward ray from (px, py) crosses an odd number of ``edges``."""

    def crossing(acc, e):
        spans = (e["y_lo"] > py) != (e["y_hi"] > py)
        x_at = e["x_lo"] + (py - e["y_lo"]) * (e["x_hi"] - e["x_lo"]) / (e["y_hi"] - e["y_lo"])
        return acc + F.when(spans, F.when(px < x_at, F.lit(1)).otherwise(F.lit(0))).otherwise(F.lit(0))

    return F.pmod(F.aggregate(edges, F.lit(0), crossing), F.lit(2)) == 1


def with_containing_features(points: DataFrame, zones: DataFrame, x: str = "lon", y: str = "lat") -> DataFrame:
    """Add ``feature_ids``: the features whose outline contains each point (empty when none).

    The index is broadcast after a size check and joined on the point's band
    and cell; the test runs inside the row, so no point is shuffled and no
    row key is needed.  Points with a NULL, NaN or infinite coordinate match
    nothing.
    """
    edges_per_row = F.aggregate(F.transform("candidates", lambda c: F.size(c["edges"])), F.lit(0), lambda a, b: a + b)
    index = bounded_broadcast(band_index(zones), max_rows=1_000_000, weight=edges_per_row, max_weight=4_000_000)
    located = points.withColumn("_band", F.floor(F.col(y) / BAND)).withColumn("_cell", F.floor(F.col(x) / CELL))
    joined = located.join(
        index, (F.col("_band") == F.col("band")) & (F.col("_cell") == F.col("cell_x")), "left"
    )
    px, py = F.col(x), F.col(y)
    hits = F.filter(F.coalesce("candidates", F.array()), lambda c: crossings_odd(c["edges"], px, py))
    return joined.withColumn("feature_ids", F.transform(hits, lambda c: c["feature_id"])).drop(
        "_band", "_cell", "band", "cell_x", "candidates"
    )
