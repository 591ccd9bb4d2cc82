"""Small hand-built trip and zone tables for edge-case tests."""

from __future__ import annotations

import datetime as dt
import json

from tripstream.sources.schemas import TRIP_SCHEMA, ZONE_TABLE_SCHEMA

X0, Y0 = -74.0, 40.7


def lattice(points, step=1 / 32):
    return [[X0 + i * step, Y0 + j * step] for i, j in points]


def ring(points):
    r = lattice(points)
    return r + [r[0]]


SQUARE = {"type": "Polygon", "coordinates": [ring([(0, 0), (4, 0), (4, 4), (0, 4)])]}
CONCAVE = {"type": "Polygon", "coordinates": [ring([(0, 0), (4, 0), (4, 4), (2, 1), (0, 4)])]}
HOLED = {
    "type": "Polygon",
    "coordinates": [ring([(0, 0), (4, 0), (4, 4), (0, 4)]), ring([(1, 1), (1, 3), (3, 3), (3, 1)])],
}
TWO_PARTS = {
    "type": "MultiPolygon",
    "coordinates": [[ring([(0, 0), (1, 0), (1, 1), (0, 1)])], [ring([(2, 2), (4, 2), (4, 4), (2, 4)])]],
}
FLAT = {"type": "Polygon", "coordinates": [ring([(0, 0), (2, 0), (4, 0)])]}

# Made-up zone features for tests: id 5 appears twice, id 6 has zero area, id 7 has no outline.
ZONES = [
    (1, "B1", "square", json.dumps(SQUARE)),
    (2, "B1", "concave", json.dumps(CONCAVE)),
    (3, "B2", "holed", json.dumps(HOLED)),
    (4, "B2", "two parts", json.dumps(TWO_PARTS)),
    (5, "B3", "main", json.dumps(SQUARE)),
    (5, "B3", "annex", json.dumps(TWO_PARTS)),
    (6, "B3", "flat", json.dumps(FLAT)),
    (7, "N/A", "no outline", None),
]


def zone_table(spark):
    return spark.createDataFrame(ZONES, ZONE_TABLE_SCHEMA)


def trip(trip_id, pickup, dropoff, pu=1, do=2, fare=10.0, tip=1.0, vendor=1, distance=1.0):
    row = {f.name: None for f in TRIP_SCHEMA.fields}
    row.update(
        trip_id=trip_id, VendorID=vendor, tpep_pickup_datetime=pickup, tpep_dropoff_datetime=dropoff,
        PULocationID=pu, DOLocationID=do, fare_amount=fare, tip_amount=tip, trip_distance=distance,
    )
    return tuple(row[f.name] for f in TRIP_SCHEMA.fields)


def trip_table(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


T0 = dt.datetime(2026, 3, 6, 12, 0, 0)  # a Friday
