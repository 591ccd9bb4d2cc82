"""Reading trip feed files without keys and zone features from GeoJSON files."""

import json
from collections import Counter

from pyspark.sql import functions as F

from tests.builders import T0, ZONES, trip, trip_table, zone_table
from tripstream.sources import tables
from tripstream.sources.schemas import TRIP_SCHEMA


def test_feed_rows_get_a_key_of_their_own(spark, tmp_path):
    # Made-up trips, two of them the same.
    rows = trip_table(spark, [trip(1, T0, T0), trip(1, T0, T0), trip(2, T0, T0, pu=3)])
    feed = str(tmp_path / "feed")
    rows.drop("trip_id").repartition(2).write.parquet(feed)
    first, again = (sorted(tuple(r) for r in tables.read_trip_feed(spark, feed).select("trip_id", "PULocationID").collect()) for _ in range(2))
    assert first == again and len({key for key, _ in first}) == 3 and None not in {key for key, _ in first}
    keyed = str(tmp_path / "keyed")
    rows.write.parquet(keyed)
    assert sorted(r["trip_id"] for r in tables.read_trip_feed(spark, keyed).collect()) == [1, 1, 2]


def test_files_of_several_layouts_read_as_one_table(spark, tmp_path):
    rows = [trip(i, T0, T0, fare=float(i)) for i in range(4)]
    trips = trip_table(spark, rows).withColumns({"passenger_count": F.lit(2).cast("long"), "airport_fee": F.lit(1.25), "cbd_congestion_fee": F.lit(0.75)})
    empty = str(tmp_path / "none")
    (tmp_path / "none").mkdir()
    assert tables.read_trip_archive(spark, empty).schema == TRIP_SCHEMA
    layouts = [
        trips,
        trips.withColumn("passenger_count", F.lit(float("nan"))).withColumnRenamed("airport_fee", "Airport_Fee").drop("cbd_congestion_fee"),
        trips.withColumns({"PULocationID": F.lit(1 << 40), "airport_fee": F.lit(None).cast("int")}).select(*reversed(trips.columns)),
    ]
    for i in (2, 0, 1, 0):
        layouts[i].withColumn("trip_id", F.col("trip_id") + 10 * i).write.mode("append").parquet(str(tmp_path / "archive" / str(i)))
    got = tables.read_trip_archive(spark, str(tmp_path / "archive"))
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in TRIP_SCHEMA]
    seen = Counter(tuple(r) for r in got.select("trip_id", "passenger_count", "PULocationID", "fare_amount", "airport_fee", "cbd_congestion_fee").collect())
    assert seen == Counter({
        (10 * i + n, *values): 2 if i == 0 else 1
        for n in range(4)
        for i, values in enumerate([(2, 1, float(n), 1.25, 0.75), (None, 1, float(n), 1.25, None), (2, None, float(n), None, 0.75)])
    })


def test_geojson_file_gives_the_same_zones_as_the_table(spark, tmp_path):
    features = [
        {"type": "Feature", "properties": {"LocationID": i if i % 2 else str(i), "borough": b, "zone": z}, "geometry": g and json.loads(g)}
        for i, b, z, g in ZONES
    ]
    path = tmp_path / "zones.geojson"
    path.write_text(json.dumps({"type": "FeatureCollection", "features": features}, indent=1))
    got = tables.parse_zones(tables.read_zone_geojson(spark, str(path))).collect()
    assert sorted(map(str, got)) == sorted(map(str, tables.parse_zones(zone_table(spark)).collect()))
