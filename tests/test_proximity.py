"""Vehicles close to each other, on made-up positions against brute force."""

import datetime as dt
import random
from math import asin, cos, radians, sin, sqrt

import pytest
from pyspark.sql import functions as F

from tripstream.functions.grid import cells_within, home_cell
from tripstream.operators import proximity
from tripstream.sources.schemas import PING_SCHEMA

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def metres(a, b):
    (la, oa), (lb, ob) = ((radians(x), radians(y)) for x, y in (a, b))
    h = sin((lb - la) / 2) ** 2 + cos(la) * cos(lb) * sin((ob - oa) / 2) ** 2
    return 2 * 6371008.8 * asin(min(1, sqrt(h)))


def ping(trip, seq, at, lat, lon):
    return (trip, seq, 1, at, lat, lon, 1, 12, 0, 0, 1, 1.0, 1.0, 2.0)


@pytest.mark.parametrize("radius", [50.0, 3_000.0, 2e6, 2.1e7])
def test_positions_within_the_radius_share_a_cell(spark, radius):
    rng, rows = random.Random(4), []
    for i in range(1500):
        lat = rng.choice([rng.uniform(-90, 90), 90.0, -90.0, 89.9999, 40.7, 0.0])
        lon = rng.choice([rng.uniform(-180, 180), 180.0, -180.0, 179.9999])
        step = radius / 111_195 * rng.uniform(0, 1)
        other = max(-90.0, min(90.0, lat + rng.uniform(-1, 1) * step))
        beside = lon + rng.uniform(-1, 1) * step / max(1e-6, cos(radians(lat)))
        rows.append((i, lat, lon, other, (beside + 180) % 360 - 180))
    near = {r[0] for r in rows if metres(r[1:3], r[3:5]) <= radius}
    frame = spark.createDataFrame(rows, "i int, lat double, lon double, lat2 double, lon2 double")
    cells = cells_within(F.col("lat"), F.col("lon"), radius)
    got = frame.select("i", F.array_contains(cells, home_cell(F.col("lat2"), F.col("lon2"), radius)).alias("meet"), F.size(cells).alias("n"), F.size(F.array_distinct(cells)).alias("distinct")).collect()
    assert len(near) > 300
    assert near <= {r["i"] for r in got if r["meet"]}
    assert all(r["n"] == r["distinct"] for r in got)
    assert sorted(r["n"] for r in got)[len(got) // 2] <= 4


def test_trips_together_match_brute_force(spark):
    rng, rows = random.Random(1), []
    for trip in range(24):
        lat, lon = 40.7 + rng.choice([0, 0.0004, 0.001]), rng.choice([-74.0, 179.9998, -179.9999])
        for seq in range(0, 150, rng.choice([1, 1, 2])):
            lat, lon = lat + rng.gauss(0, 1e-5), (lon + rng.gauss(0, 1e-5) + 180) % 360 - 180
            rows.append(ping(trip, seq, T0 + dt.timedelta(seconds=seq + trip % 5, microseconds=rng.choice([0, 400_000])), lat, lon))
    rows += rows[:200] + [ping(1, 900, T0, None, 0.0), ping(2, 900, T0, float("nan"), 0.0), ping(3, 900, T0, 91.0, 0.0)]
    shared = {}
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[3].replace(microsecond=0) == b[3].replace(microsecond=0) and a[1] < 900 and b[1] < 900 and metres(a[4:6], b[4:6]) <= 50:
                shared.setdefault((a[0], b[0]), set()).add(a[3].replace(microsecond=0))
    want = {(*pair, len(s), min(s), max(s)) for pair, s in shared.items() if len(s) >= 60}
    got = proximity.trips_together(spark.createDataFrame(rows, PING_SCHEMA)).collect()
    assert len(want) > 10
    assert {tuple(r) for r in got} == want
    assert len(got) == len(want)


def test_nearest_free_vehicles_match_brute_force(spark):
    rng, rows = random.Random(2), []
    for trip in range(220):
        start = T0 + dt.timedelta(seconds=rng.randrange(0, 20_000, 50))
        spot = rng.choice([(40.7, -74.0), (40.7, -74.0), (41.2, -73.0), (-33.0, 151.0)])
        a, b = ((spot[0] + rng.choice([0, rng.uniform(-0.05, 0.05)]), spot[1] + rng.choice([0, rng.uniform(-0.05, 0.05)])) for _ in range(2))
        rows += [ping(trip, 0, start, *a), ping(trip, 5, start + dt.timedelta(seconds=rng.randrange(0, 2000, 50)), *b)]
        rows += [ping(trip, 5, start + dt.timedelta(seconds=9000), 0.0, 0.0), ping(trip, 9, start, 95.0, 0.0)] * (trip % 7 == 0)
    ends = {}
    for r in rows:
        if abs(r[4]) <= 90:
            ends.setdefault(r[0], []).append((r[1], r[3], r[4], r[5]))
    starts = {t: min(own) for t, own in ends.items()}
    stops = {t: min(own, key=lambda r: (-r[0], *r[1:])) for t, own in ends.items()}
    want = []
    for trip, (_, at, *place) in starts.items():
        near = [(metres(place, s[2:]), other) for other, s in stops.items() if other != trip and s[1] < at <= s[1] + dt.timedelta(hours=1)]
        want += [(trip, rank, other, pytest.approx(far, abs=1e-5)) for rank, (far, other) in enumerate(sorted(near)[:3], 1)]
    got = proximity.nearest_free(proximity.trip_ends(spark.createDataFrame(rows, PING_SCHEMA)))
    assert len({w[0] for w in want}) > 150
    assert sorted(tuple(r) for r in got.collect()) == sorted(want, key=lambda w: w[:2])


def test_no_positions(spark):
    none = spark.createDataFrame([], PING_SCHEMA)
    assert proximity.trips_together(none).count() == 0
    assert proximity.nearest_free(proximity.trip_ends(none)).count() == 0
