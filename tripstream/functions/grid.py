"""Cells on the sphere for joining positions that lie close to each other.

Latitude is cut into bands and each band into equal cells of longitude.  All
sizes follow from a search radius, so that the cells a circle of that radius
touches are few (at most four, except near the poles).  A position has one
home cell; whatever lies within the radius of a point has its home in a cell
that the point's circle touches.  Longitudes meet at the date line.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from .geo import EARTH_RADIUS_M

# Circles are drawn a little wider than asked, by more than distances can be rounded.
MARGIN_M = 1e-3


def on_map(lat: Column, lon: Column) -> Column:
    """True for coordinates within -90 to 90 and -180 to 180; null, NaN and infinity are not."""
    return F.coalesce(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0), F.lit(False))


def _band(lat: Column, radius_m: float) -> Column:
    height = math.degrees(2 * radius_m / EARTH_RADIUS_M)
    return F.floor((lat + 90.0) / height)


def _cells_around(band: Column, radius_m: float) -> Column:
    """How many cells a band has: as many as are two radii wide at its edge nearer to a pole."""
    step = 2 * radius_m / EARTH_RADIUS_M
    edge = F.greatest(F.abs(band * step - math.pi / 2), F.abs((band + 1) * step - math.pi / 2))
    return F.greatest(F.lit(1), F.floor(2 * math.pi * F.cos(F.least(edge, F.lit(math.pi / 2))) / step)).cast("long")


def home_cell(lat: Column, lon: Column, radius_m: float) -> Column:
    """The cell that a position lies in, as ``(band, cell)``."""
    band = _band(lat, radius_m)
    count = _cells_around(band, radius_m)
    return F.struct(band.alias("band"), F.pmod(F.floor((lon + 180.0) / 360.0 * count), count).alias("cell"))


def cells_within(lat: Column, lon: Column, radius_m: float) -> Column:
    """All cells that can hold a position within ``radius_m`` of this one."""
    angle = (radius_m + MARGIN_M) / EARTH_RADIUS_M
    reach = math.degrees(angle)
    polar = F.abs(lat) + reach >= 90.0
    beside = F.when(polar, 180.0).otherwise(F.degrees(F.asin(F.least(F.lit(1.0), math.sin(min(angle, math.pi / 2)) / F.cos(F.radians(lat))))))

    def row(band: Column) -> Column:
        count = _cells_around(band, radius_m)
        first = F.floor((lon - beside + 180.0) / 360.0 * count)
        last = F.floor((lon + beside + 180.0) / 360.0 * count)
        steps = F.sequence(first, F.least(last, first + count - 1))
        return F.transform(steps, lambda at: F.struct(band.alias("band"), F.pmod(at, count).alias("cell")))

    lowest, highest = _band(F.greatest(lat - reach, F.lit(-90.0)), radius_m), _band(F.least(lat + reach, F.lit(90.0)), radius_m)
    return F.flatten(F.transform(F.sequence(lowest, highest), row))
