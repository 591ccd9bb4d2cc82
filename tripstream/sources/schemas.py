"""Declared schemas of every table the jobs read or write.

Every read declares its schema; types are never inferred.
"""

from pyspark.sql import types as T

# The trip feed's 20 columns, in feed order, preceded by the record key.
TRIP_FEED_COLUMNS = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", T.DoubleType()),
]

TRIP_SCHEMA = T.StructType(
    [T.StructField("trip_id", T.LongType())]
    + [T.StructField(name, dtype) for name, dtype in TRIP_FEED_COLUMNS]
)

# Zone features as stored: the outline is GeoJSON geometry text.
ZONE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("geometry", T.StringType()),
    ]
)

# A GeoJSON file of zone features; ids may be written as text.
GEOJSON_SCHEMA = "features array<struct<properties: struct<LocationID: string, borough: string, zone: string>, geometry: string>>"

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
# Polygons -> rings -> vertices; x is longitude, y is latitude.
OUTLINE = T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("geometry", OUTLINE),
    ]
)

# The stored per-second position table.
PING_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("second", T.IntegerType()),
        T.StructField("microsecond", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_profit", T.DoubleType()),
    ]
)
PING_COLUMNS = [f.name for f in PING_SCHEMA.fields]
# A power of two, so that scaling doesn't round; a step is less than a nanometre.
STEPS_PER_DEGREE = 2.0**47
# A written ping table has coordinates and times in these columns as well (see ``sources.tables.write_pings``).
STORED_PING_SCHEMA = T.StructType([*PING_SCHEMA.fields, *(T.StructField(c, T.LongType()) for c in ("lat_steps", "lon_steps", "start_micros"))])

# Records of the position topic, as a stream consumer receives them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Fields of one published position message.
EVENT_FIELDS = [
    ("vendor_id", T.IntegerType()),
    ("timestamp", T.LongType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("day_of_week", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("total_profit", T.DoubleType()),
]
EVENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in EVENT_FIELDS])

# The served table: five doubles and an epoch-millisecond time column, stored with the record's place in the topic.
SERVED_COLUMNS = ["timestamp", "lat", "lon", "fare_amount", "tip_amount", "total_profit"]
SERVED_KEY = ["partition", "offset"]
SERVED_SCHEMA = (
    "partition int, offset bigint, timestamp bigint, lat double, lon double, "
    "fare_amount double, tip_amount double, total_profit double, event_date date"
)
