"""Topic decoding against a plain-Python decoder, topic reports, and the streaming jobs."""

import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tests.plain_decoder import FIELDS, decode
from tripstream.functions.codec import decode_frame, encode_event


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def _expected(folder):
    rows = pq.read_table(f"{folder}/gps_messages.parquet").to_pylist()
    return rows, {(r["partition"], r["offset"]): decode(r["value"]) for r in rows}


# Made-up message values covering every rejection reason.
ODD_VALUES = [
    (None, "empty"),
    (b"", "empty"),
    (b"\xff\xfe{}", "not_utf8"),
    (b'{"timestamp": 1', "not_json"),
    (b"[1, 2]", "not_json"),
    (b"null", "not_json"),
    (b'{"lat": 1.0}', "no_timestamp"),
    (b'{"timestamp": null}', "no_timestamp"),
    (b'{"timestamp": "1749246060123"}', "no_timestamp"),
    (b'{"timestamp": NaN}', "bad_timestamp"),
    (b'{"timestamp": 1e30}', "bad_timestamp"),
    (b'{"timestamp": -1}', "bad_timestamp"),
    (b'{"timestamp": 1749246060123.456, "lat": null, "lon": Infinity, "extra": "x"}', None),
    (b'{\n  "timestamp": 1749246060123,\n  "vendor_id": 2.5\n}', None),
]


def test_reasons_for_hand_made_values(spark):
    df = spark.createDataFrame([(v,) for v, _ in ODD_VALUES], "value binary")
    got = decode_frame(df).select("reason", F.col("timestamp").alias("ts"), "lon", F.col("vendor_id").alias("v")).collect()
    assert [r["reason"] for r in got] == [reason for _, reason in ODD_VALUES]
    assert got[-2]["ts"] == 1749246060123 and got[-2]["lon"] == float("inf")
    assert got[-1]["ts"] == 1749246060123 and got[-1]["v"] is None


def _served_expected(folder):
    rows, expected = _expected(folder)
    return [(r, expected[(r["partition"], r["offset"])]) for r in rows if expected[(r["partition"], r["offset"])][0] is None]


def _served_tuple(e):
    return (e[2], e[3], e[4], e[6], e[7], e[8])


def _multiset(rows):
    out = {}
    for r in rows:
        key = tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
        out[key] = out.get(key, 0) + 1
    return out


def _record(offset, event_ms, broker):
    value = json.dumps({"vendor_id": 1, "timestamp": event_ms, "lat": 40.7, "lon": -73.9, "fare_amount": 5.0}).encode()
    return ("vehicle_positions", 0, offset, dt.datetime.fromtimestamp(broker, dt.timezone.utc), 0, None, value)


def test_only_strict_json_objects_with_real_numbers_are_served(spark):
    # Made-up values, most of them deliberately broken.
    cases = {
        "{'timestamp': 1}": "not_json", '{"timestamp": 1} trailing': "not_json", '[{"timestamp": 1}]': "not_json",
        '{"timestamp": "NaN"}': "no_timestamp", '{"timestamp": NaN}': "bad_timestamp", '{"timestamp": "5"}': "no_timestamp",
        ' {"timestamp": 5, "lat": "Infinity"}\n': None,
    }
    rows = spark.createDataFrame([(k.encode(),) for k in cases], "value binary")
    got = {bytes(r["value"]).decode(): r for r in decode_frame(rows).collect()}
    assert {k: r["reason"] for k, r in got.items()} == cases
    assert got[' {"timestamp": 5, "lat": "Infinity"}\n']["lat"] is None


def test_numbers_that_are_not_finite_survive_encoding(spark):
    values = "1 AS vendor_id, 5 AS timestamp, double('NaN') AS lat, double('-Infinity') AS lon, 1 AS day_of_week, 1D AS fare_amount, NULL AS tip_amount, 1D AS total_profit"
    sent = spark.sql(f"SELECT {values}").select(encode_event().cast("binary").alias("value"))
    back = decode_frame(sent).first()
    assert back["ok"] and math.isnan(back["lat"]) and back["lon"] == -math.inf


def test_decoder_rejects_numbers_that_json_does_not_have(spark):
    # Made-up values at the edge of what a lenient reader takes.
    values = [
        b'{"timestamp": 5, "lat": -INF}', b'{"timestamp": 5, "lat": +Infinity}', b'{"timestamp": +5}', b'{"timestamp": 5, "lat": INF}',
        b'{"timestamp": 5, "lat": -Infinity, "note": "+INF \\" +1"}', b'{"timestamp": 5e+3}', b'{"timestamp": "NaN", "x": {"timestamp": 5}}',
        b'{"timestamp": NaN, "x": "timestamp"}', b'{"timestamp": 5, "lat": "NaN", "lon": NaN}',
    ]
    got = decode_frame(spark.createDataFrame([(v,) for v in values], "value binary")).select("reason", *FIELDS).collect()
    assert [repr(tuple(r)) for r in got] == [repr(decode(v)) for v in values]


def parses(df):
    """How often the optimized plan reads whole messages."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return plan.count("StructField(vendor_id,DoubleType,true), StructField(timestamp")
