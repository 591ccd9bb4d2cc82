"""Ping-table slices, reports and publishing against DuckDB statements, plus hand-built publishing cases."""

import datetime as dt
import glob
import json
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.duck_compare import assert_same_rows, duck
from tripstream.plans import ping_reports
from tripstream.session import run_dir
from tripstream.sources import tables
from tripstream.sources.schemas import PING_SCHEMA

PING_REPORTS = [
    "slice_hours", "bucket_by_second", "order_by_second", "minute_of_week_load", "ping_quality_report",
    "ping_grid_density", "trip_summary_from_pings", "ping_sequence_gaps", "ping_revenue_by_hour",
    "nearest_pings", "ping_speeds", "write_ping_table", "publish_minute", "publish_to_topic", "publish_window", "pings_in_area",
]


@pytest.mark.parametrize("name", PING_REPORTS)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_ping_report_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    sql = getattr(ping_reports, name.upper() + "_SQL")
    assert_same_rows(getattr(ping_reports, name)(spark, folder), duck(folder), sql, abs_tol=1e-6)


def test_order_by_second_never_decreases(spark, odd):
    seconds = [r["second"] for r in ping_reports.order_by_second(spark, odd).collect()]
    assert seconds == sorted(seconds)


def ping(trip_id, seq, hour, minute, second, micro, dow=6, tip=1.0):
    ts = dt.datetime(2026, 3, 6, hour, minute, second, tzinfo=dt.timezone.utc)
    return (trip_id, seq, 1, ts, 40.7, -73.9, dow, hour, minute, second, micro, 10.0, tip, None if tip is None else 10.0 + tip)


def test_sequence_gaps_on_hand_made_trips(spark, tmp_path):
    # Made-up trips: 1 has two holes, 2 and 4 none, 3 one long hole; trip 1 repeats two rows.
    rows = []
    for trip_id, seqs in [(1, [0, 1, 2, 5, 6, 9]), (2, [3, 4, 5]), (3, [0, 10]), (4, [7])]:
        rows += [ping(trip_id, s, 21, 0, 0, 1) for s in seqs]
    folder = tmp_path / "tables"
    spark.createDataFrame(rows + rows[:2], PING_SCHEMA).write.parquet(str(folder / "gps_pings.parquet"))
    gaps = sorted(tuple(r) for r in ping_reports.ping_sequence_gaps(spark, str(folder)).collect())
    assert gaps == [(1, 3, 2), (1, 7, 2), (3, 1, 9)]
    assert_same_rows(ping_reports.ping_sequence_gaps(spark, str(folder)), duck(str(folder)), ping_reports.PING_SEQUENCE_GAPS_SQL)


def test_a_minute_slice_reads_few_row_groups(spark):
    path = run_dir(spark, "pings")
    values = {"trip_id": F.col("id"), "day_of_week": F.lit(6), "hour": (F.rand(1) * 24).cast("int"), "minute": (F.rand(2) * 60).cast("int"), "lat": F.rand(3)}
    pings = spark.range(60_000).select(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in PING_SCHEMA.fields))
    tables.write_pings(pings.coalesce(1), path, row_group_bytes=32 * 1024)
    files = glob.glob(f"{path.removeprefix('file:')}/day_of_week=6/*.parquet")
    groups = [{c["path_in_schema"]: c["statistics"] for c in g["columns"]} for f in files for g in pq.read_metadata(f).to_dict()["row_groups"]]
    touched = [g for g in groups if g["hour"]["min"] <= 21 <= g["hour"]["max"] and (g["hour"]["min"] < g["hour"]["max"] or g["minute"]["min"] <= 41 <= g["minute"]["max"])]
    assert len(groups) > 20
    assert 0 < len(touched) <= 3


def test_a_stored_ping_takes_few_bytes(spark):
    path = run_dir(spark, "pings")
    # Made-up trips of 20 minutes, each on a straight line.
    second = F.col("id") % 1200
    start, end = F.xxhash64("trip_id") % 1000 / 7000.0, F.xxhash64("trip_id", F.lit(1)) % 1000 / 7000.0
    along = start + (end - start) * second / 1200.0
    values = {
        "seq": second, "timestamp": F.timestamp_seconds(F.lit(1_773_435_600) + second), "lat": along + 40.7, "lon": along - 73.9,
        "day_of_week": F.lit(6), "hour": F.lit(21), "minute": F.floor(second / 60), "second": second % 60, "microsecond": F.floor(F.rand(1) * 1_000_000),
    }
    trips = spark.range(0, 600_000, 1, 1).withColumn("trip_id", F.floor(F.col("id") / 1200))
    pings = trips.select(*(values.get(f.name, F.col("trip_id")).cast(f.dataType).alias(f.name) for f in PING_SCHEMA.fields))
    tables.write_pings(pings, path)
    files = glob.glob(f"{path.removeprefix('file:')}/day_of_week=6/*.parquet")
    assert sum(os.path.getsize(f) for f in files) < 8 * 600_000
    assert tables.read_pings(spark, path).exceptAll(pings).isEmpty()


def test_stored_times_are_kept_and_take_little_space(spark):
    path = run_dir(spark, "pings")
    # Made-up pings: 2,000 trips of 5 minutes that start on different days, and rows whose second or time is missing or extreme.
    values = {
        "trip_id": F.floor(F.col("id") / 300), "seq": F.col("id") % 300, "day_of_week": F.lit(6), "hour": F.lit(21), "minute": F.floor(F.col("id") % 300 / 60),
        "timestamp": F.timestamp_seconds(F.lit(1_773_435_600) + F.floor(F.col("id") / 300) * 7919 % 1000 * 86_400 + F.col("id") % 300),
    }
    trips = spark.range(0, 600_000, 1, 1).select(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in PING_SCHEMA.fields))
    odd = spark.sql("SELECT * FROM VALUES (-1L, NULL, 7L), (-2L, 5L, NULL), (-3L, 9223372036854775807L, 7L), (-4L, -9000000000000L, 9000000000000000L), (-5L, 3L, -1L) AS t(trip_id, seq, us)")
    odd = odd.withColumns({"timestamp": F.timestamp_micros("us"), "day_of_week": F.lit(6)}).drop("us")
    pings = trips.unionByName(odd, allowMissingColumns=True)
    tables.write_pings(pings, path)
    assert tables.read_pings(spark, path).exceptAll(pings).isEmpty() and tables.read_pings(spark, path).count() == 600_005
    files = [pq.read_metadata(f) for f in glob.glob(f"{path.removeprefix('file:')}/day_of_week=6/*.parquet")]
    columns = [f.row_group(g).column(c) for f in files for g in range(f.num_row_groups) for c in range(f.num_columns)]
    times = [c.total_compressed_size for c in columns if c.path_in_schema in ("timestamp", "start_micros")]
    assert sum(times) < 0.2 * 600_000


def test_stored_coordinates_keep_every_bit(spark):
    path = run_dir(spark, "pings")
    values = [40.7, -73.98765432101234, 0.1, -0.1, 0.0, -0.0, 5e-324, 179.99999999999997, 65536.0, 1e300, math.inf, -math.inf, math.nan, None]
    rows = [(i, *ping(i, 0, 21, 41, 0, 5)[1:4], a, values[-1 - i], *ping(i, 0, 21, 41, 0, 5)[6:]) for i, a in enumerate(values)]
    tables.write_pings(spark.createDataFrame(rows, PING_SCHEMA), path)
    got = {r["trip_id"]: (repr(r["lat"]), repr(r["lon"])) for r in tables.read_pings(spark, path).collect()}
    assert got == {i: (repr(a), repr(values[-1 - i])) for i, a in enumerate(values)}
