"""Travel times over chains of zones and runs of vehicles, on made-up trips against plain Python."""

import datetime as dt
import heapq
import random
from collections import defaultdict

from tests.builders import T0, trip, trip_table
from tripstream.plans import fleet_reports, graphs
from tripstream.sources.schemas import TRIP_SCHEMA


def stored(spark, rows, tmp_path) -> str:
    trip_table(spark, rows).write.parquet(str(tmp_path / "trip_records.parquet"))
    return str(tmp_path)


def quickest(legs, source):
    best, open_ = {}, [(0, 0, source)]
    while open_:
        time, count, node = heapq.heappop(open_)
        if node not in best:
            best[node] = (time, count)
            for (a, b), t in legs.items():
                if a == node:
                    heapq.heappush(open_, (time + t, count + 1, b))
    return best


def test_travel_times_equal_dijkstras(spark, tmp_path):
    rng, rows, durations = random.Random(3), [], defaultdict(list)
    for i in range(900):
        a = rng.randrange(1, 30)
        b, d = a + rng.choice([-1, 1, 1, 2, 0]), rng.choice([-5, 0, 10_801, *range(60, 400, 20), *range(60, 400, 20)])
        rows.append(trip(i, T0, T0 + dt.timedelta(seconds=d), a, b))
        if a != b and 1 <= d <= 10800:
            durations[a, b].append(d)
    rows += rows[:50] + [trip(1000 + i, T0, T0 + dt.timedelta(seconds=7000), 1, 2) for i in range(200)]
    durations[1, 2] += [7000] * 200
    legs = {pair: sorted(own)[(len(own) + 1) // 2 - 1] for pair, own in durations.items() if len(own) >= 5}
    want = {}
    for source in {a for a, _ in legs}:
        for node, best in quickest(legs, source).items():
            if node != source:
                want[source, node] = (legs[source, node], 1) if (source, node) in legs else best
    got = {(r[0], r[1]): (r[2], r[3]) for r in graphs.zone_travel_times(spark, stored(spark, rows, tmp_path)).collect()}
    assert max(n for _, n in want.values()) > 8
    assert got == want


def test_vehicle_runs_equal_a_plain_queue(spark, tmp_path):
    rng, rows = random.Random(4), []
    for i in rng.sample(range(5000), 700):
        start = T0 + dt.timedelta(days=rng.randrange(2), minutes=rng.randrange(0, 600, 5), microseconds=rng.choice([0, 0, 1]))
        rows.append(trip(i, start, start + dt.timedelta(minutes=rng.choice([-5, 0, 5, 10, 30])), rng.randrange(1, 5), rng.randrange(1, 5)))
    names, waiting, runs, want = TRIP_SCHEMA.names, defaultdict(list), {}, {}
    for row in sorted(rows, key=lambda r: (r[2], r[0])):
        i, start, end, pu, do = (row[names.index(c)] for c in ("trip_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"))
        if end < start:
            continue
        line = waiting[start.date(), pu]
        previous = min((v for v in line if v[0] < start), default=None)
        if previous:
            line.remove(previous)
        runs[i] = (runs[previous[1]][0], runs[previous[1]][1] + 1) if previous else (i, 1)
        want[i] = (start.date(), *runs[i], previous and previous[1])
        waiting[start.date(), do].append((end, i))
    folder = stored(spark, [*rows, *rows[:40], trip(9000, T0, None), trip(9001, None, T0), trip(9002, T0, T0, pu=None)], tmp_path)
    got = fleet_reports.vehicle_runs(spark, folder).collect()
    assert max(n for _, n in runs.values()) > 10
    assert {r[0]: tuple(r)[1:] for r in got} == want
    assert len(got) == len(want)
