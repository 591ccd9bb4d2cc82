"""The ping table by place, and alarms for silent partitions, on made-up rows."""

import datetime as dt
import glob
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tripstream.session import run_dir
from tripstream.sources import tables
from tripstream.sources.area_table import pings_in_box, write_by_area
from tripstream.sources.schemas import MESSAGE_SCHEMA, PING_SCHEMA
from tripstream.streaming import silence

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_a_box_query_skips_most_row_groups_and_loses_nothing(spark):
    n = 60_000
    place = {"lat": F.rand(1) * 0.4 + 40.5, "lon": F.rand(2) * 0.5 - 74.2}
    made = spark.range(n).select(
        F.col("id").alias("trip_id"), F.lit(0).cast("long").alias("seq"), *(F.lit(1).cast(f.dataType).alias(f.name) if f.name not in place else place[f.name].alias(f.name) for f in PING_SCHEMA.fields[2:] if f.name != "timestamp"),
        F.timestamp_seconds("id").alias("timestamp"),
    ).select(*PING_SCHEMA.names)
    odd = spark.createDataFrame(
        [(-i, 0, 1, T0, lat, lon, 1, 1, 1, 1, 1, None, None, None) for i, (lat, lon) in enumerate([(40.65, -74.0), (40.7, -73.95), (40.7, -73.95), (float("nan"), -73.97), (95.0, -73.97), (40.66, float("inf"))], 1)],
        PING_SCHEMA,
    )
    path = run_dir(spark, "by-area")
    pings = made.union(odd)
    write_by_area(pings, path, row_group_bytes=64 * 1024)
    assert tables.read_pings(spark, path).exceptAll(pings).isEmpty()
    assert tables.read_pings(spark, path).count() == n + 6
    for lon, lat in (((-74.0, -73.95), (40.65, 40.70)), ((-74.2, -74.1), (40.5, 40.52))):
        got = pings_in_box(spark, path, lon, lat)
        want = pings.where(F.col("lon").between(*lon) & F.col("lat").between(*lat))
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).isEmpty()
        groups = [g for f in glob.glob(f"{path.removeprefix('file:')}/*.parquet") for g in pq.read_metadata(f).to_dict()["row_groups"]]
        held = [{c["path_in_schema"]: c["statistics"] for c in g["columns"]} for g in groups]
        touched = [h for h in held if not (h["lat"] and h["lat"]["has_min_max"]) or all(h[c]["min"] <= high and h[c]["max"] >= low for c, (low, high) in (("lon", lon), ("lat", lat)))]
        assert len(groups) > 20
        assert len(touched) < len(groups) / 4


def test_no_file_by_area_holds_more_rows_than_one_task_can_sort(spark):
    path, n = run_dir(spark, "by-area"), 3_000_000
    own = {"trip_id": F.col("id"), "lat": F.lit(95.0), "timestamp": F.timestamp_seconds("id")}
    write_by_area(spark.range(n).select(*[own.get(f.name, F.lit(1)).cast(f.dataType).alias(f.name) for f in PING_SCHEMA]), path)
    held = [pq.read_metadata(f).num_rows for f in glob.glob(f"{path.removeprefix('file:')}/*.parquet")]
    assert sum(held) == n
    assert max(held) < 2_000_000


def plain_silences(times):
    newest, out = max(t for own in times.values() for t in own), set()
    for partition, own in times.items():
        own = sorted(own)
        out |= {(partition, a, b) for a, b in zip(own, own[1:], strict=False) if (b - a).total_seconds() > 900}
        if (newest - own[-1]).total_seconds() > 900:
            out.add((partition, own[-1], None))
    return out


def test_silences_in_any_arrival_order_with_restarts(spark):
    rng, rows = random.Random(1), []
    for partition in range(3):
        at = T0
        for i in range(120):
            at += dt.timedelta(seconds=rng.choice([5, 300, 899, 900]) if rng.random() < 0.9 else rng.choice([900.000001, 4000]))
            rows.append(("t", partition, i, at, 0, None, None))
    rows = [r for r in rows if r[1] != 2 or r[3] < T0 + dt.timedelta(hours=4)]
    landing, folder, ckpt = run_dir(spark, "landing"), run_dir(spark, "silence"), run_dir(spark, "ckpt")
    first = [r for r in rows if r[3] < T0 + dt.timedelta(hours=6)]
    late = [r for r in first if rng.random() < 0.2]
    steps = [[r for r in first if r not in late], late, [r for r in rows if r not in first]]
    seen = []
    for i, step in enumerate(steps):
        spark.createDataFrame(step, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{landing}/step={i}")
        for _ in range(2):
            silence.start_silence_watch(tables.file_stream(spark, landing, MESSAGE_SCHEMA), folder, ckpt).awaitTermination()
        seen += step
        times = {p: [r[3] for r in seen if r[1] == p] for p in {r[1] for r in seen}}
        got = [(r[0], *(t and t.astimezone(dt.timezone.utc) for t in r[1:])) for r in silence.current_silences(spark, folder).collect()]
        assert len(got) == len(set(got))
        assert set(got) == plain_silences(times)
    alarms = silence.raised_alarms(spark, folder)
    raised = {(r["partition"], r["silent_from"].astimezone(dt.timezone.utc)) for r in alarms.collect()}
    assert {(p, a) for p, a, _ in plain_silences(times)} <= raised
    assert alarms.where("silent_until is null").count() > 0
    assert alarms.groupBy("partition", "silent_from").count().where("count > 1").count() == 0
