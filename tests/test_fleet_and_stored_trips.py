"""Fleet reports, late records, dwell times and stored trips against SQL and brute force."""

import datetime as dt
import json
import random
from collections import defaultdict
from functools import cache

import pytest

from tests.builders import T0, X0, Y0, trip, trip_table, zone_table
from tests.duck_compare import assert_same_rows, duck
from tests.plain_decoder import decode
from tripstream.plans import fleet_reports, zone_reports
from tripstream.sources.schemas import PING_SCHEMA
from tripstream.sources.tables import write_pings


@pytest.mark.parametrize("which", ["small", "odd"])
def test_vehicle_balance_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(fleet_reports.zone_vehicle_balance(spark, folder), duck(folder), fleet_reports.ZONE_VEHICLE_BALANCE_SQL)


def most_pairs(times: list[dt.datetime]) -> int:
    """The largest number of disjoint pairs at most 300 s apart, by trying all."""

    @cache
    def best(left: frozenset) -> int:
        if len(left) < 2:
            return 0
        one, rest = min(left), left - {min(left)}
        paired = [1 + best(rest - {o}) for o in rest if abs(times[o] - times[one]) <= dt.timedelta(seconds=300)]
        return max([best(rest), *paired])

    return best(frozenset(range(len(times))))


def test_pooled_savings_are_the_most_possible(spark, tmp_path):
    draw = random.Random(5)
    rows, times = [], defaultdict(list)
    for i in range(120):
        # Made-up pickups around a full hour; some are equal, some exactly 300 s apart.
        at = T0 + dt.timedelta(seconds=draw.choice([0, 1, 299, 300, 301, 600]) + draw.randrange(-4, 5) * 450, microseconds=draw.choice([0, 0, 1]))
        pair = (draw.randrange(1, 5), draw.randrange(1, 5))
        rows.append(trip(i, at, None, *pair))
        times[pair].append(at)
    rows += [rows[0], trip(900, None, T0), trip(901, T0, T0, pu=None)]
    trip_table(spark, rows).write.parquet(str(tmp_path / "trip_records.parquet"))
    got = {(r[0], r[1]): (r[2], r[3]) for r in fleet_reports.pooled_trip_savings(spark, str(tmp_path)).collect()}
    assert got == {pair: (len(t), most_pairs(t)) for pair, t in times.items()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_dwell_counts_assigned_seconds_once(spark, request, which):
    folder = request.getfixturevalue(which)
    seconds = defaultdict(set)
    for r in zone_reports.ping_zone_assignment(spark, folder).where("LocationID IS NOT NULL").collect():
        seconds[r["trip_id"], r["LocationID"]].add(r["seq"])
    got = {(r[0], r[1]): r[2] for r in zone_reports.ping_dwell_by_zone(spark, folder).collect()}
    assert got == {k: len(v) for k, v in seconds.items()}


def stored(trip_id, seq, x, y):
    at = T0.replace(tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seq)
    return (trip_id, seq, 1, at, Y0 + y / 32, X0 + x / 32, 6, at.hour, at.minute, at.second, 5, 10.0, 1.0, 11.0)


def test_stored_trips_are_checked_against_their_records(spark, tmp_path):
    # Made-up trips; zone 1 is the square from (0, 0) to (4, 4), zone 5 has two features, zone 7 no outline.
    later = lambda s: T0 + dt.timedelta(seconds=s)
    records = [
        trip(1, T0, later(2), 1, 1), trip(1, T0, later(2), 1, 1), trip(2, T0, later(2), 1, 1), trip(3, T0, T0, 1, 1), trip(4, T0, later(-9), 1, 1),
        trip(5, T0, None, 1, 1), trip(6, T0, later(2), 5, 7), trip(7, T0, later(2), 99, 5), trip(9, T0, later(2), 1, 1),
    ]
    pings = [
        stored(1, 0, 1, 1), stored(1, 1, 2, 2),
        stored(2, 0, 1, 1), stored(2, 1, 2.9, 1), stored(2, 1, 2.9, 1),  # ends at x = 4.8, outside
        stored(3, 0, 1, 1), stored(4, 0, 9, 9),
        stored(6, 0, 3, 1), stored(6, 1, 3, 1),
        stored(8, 0, 1, 1),
        stored(9, 0, 1, 1), stored(9, 0, 2, 1), stored(9, 1, 1, 1),
    ]
    trip_table(spark, records).write.parquet(str(tmp_path / "ping_trips.parquet"))
    spark.createDataFrame(pings, PING_SCHEMA).write.parquet(str(tmp_path / "gps_pings.parquet"))
    zone_table(spark).write.parquet(str(tmp_path / "taxi_zones.parquet"))
    got = {r[0]: tuple(r)[1:] for r in zone_reports.trip_ping_consistency(spark, str(tmp_path)).collect()}
    assert got == {
        1: (2, 2, True, True), 2: (2, 3, True, False), 3: (1, 1, None, True), 4: (1, 1, False, None), 5: (0, 0, None, None),
        6: (4, 2, True, None), 7: (0, 0, None, None), 8: (None, 1, None, None), 9: (2, 3, None, None),
    }
