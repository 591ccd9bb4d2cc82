"""Planar and spherical geometry on native Spark types.

Outlines are ``array<array<array<struct<x,y>>>>``: polygons, rings, vertices,
x = longitude and y = latitude, each ring closed by repeating its first vertex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..sources.schemas import OUTLINE, STEPS_PER_DEGREE
from .codec import is_json_object

EARTH_RADIUS_M = 6371008.8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_geojson_outline(text) -> Column:
    """GeoJSON Polygon or MultiPolygon text to a nested outline; NULL otherwise.

    Polygon coordinates are one level shallower, so they are wrapped in a
    one-element list before parsing.  Unparseable text gives NULL.
    """
    text = F.when(is_json_object(_col(text)), _col(text))
    gtype = F.get_json_object(text, "$.type")
    coords = F.get_json_object(text, "$.coordinates")
    nested = F.when(gtype == "MultiPolygon", coords).when(
        gtype == "Polygon", F.concat(F.lit("["), coords, F.lit("]"))
    )
    raw = F.from_json(nested, "array<array<array<array<double>>>>")
    outline = F.transform(
        raw,
        lambda poly: F.transform(
            poly,
            lambda ring: F.transform(
                ring, lambda v: F.struct(F.get(v, 0).alias("x"), F.get(v, 1).alias("y"))
            ),
        ),
    )
    return outline.cast(OUTLINE)


def ring_signed_area2(ring) -> Column:
    """Twice the signed shoelace area of a closed ring, measured from its first vertex to keep digits."""
    ring = _col(ring)
    n, origin = F.size(ring), F.get(ring, 0)
    x, y = (lambda i, a=axis: F.element_at(ring, i)[a] - origin[a] for axis in ("x", "y"))
    idx = F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0)))
    return F.when(
        n >= 2,
        F.aggregate(
            idx,
            F.lit(0.0),
            lambda acc, i: acc
            + x(i + 1) * y(i + 2)
            - x(i + 2) * y(i + 1),
        ),
    ).otherwise(F.lit(0.0))


def outline_area(outline) -> Column:
    """Planar area: per polygon, |first ring| minus |other rings|, summed."""
    outline = _col(outline)

    def poly_area(poly):
        rings = F.transform(poly, lambda r: F.abs(ring_signed_area2(r)) / 2.0)
        first = F.coalesce(F.get(rings, 0), F.lit(0.0))
        total = F.aggregate(rings, F.lit(0.0), lambda a, x: a + x)
        return first - (total - first)

    return F.aggregate(F.transform(outline, poly_area), F.lit(0.0), lambda a, x: a + x)


def interpolate_position(start, end, fraction) -> Column:
    """The point at ``fraction`` of the straight line from ``start`` to ``end`` (constant speed).

    ``start`` and ``end`` are coordinates of one axis; NULL if either is NULL.
    The point is a whole number of steps, which ping tables store in few bits;
    doubles from 32 degrees on are no finer anyway.
    """
    start, end, fraction = (_col(c) for c in (start, end, fraction))
    return F.rint((start + fraction * (end - start)) * STEPS_PER_DEGREE) / STEPS_PER_DEGREE


def haversine_m(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance in metres on a sphere of radius 6371008.8 m."""
    lon1, lat1, lon2, lat2 = (_col(c) for c in (lon1, lat1, lon2, lat2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def finite(c) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
