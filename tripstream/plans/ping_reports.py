"""Jobs over the stored ping table: slices, publishing, quality and movement reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codec import decode_frame
from ..functions.geo import finite, haversine_m
from ..functions.timefn import hour_of, instant_seconds, minute_of, second_of
from ..operators import publish as pub
from ..operators import slices
from ..session import run_dir, table
from ..sources import area_table, tables
from ..sources.schemas import EVENT_FIELDS
from .trajectories import minute_of_week_grid

# The replay demo's clock: a Friday evening minute, UTC.
REPLAY_AT = dt.datetime(2026, 3, 13, 21, 41, tzinfo=dt.timezone.utc)
REPLAY_WINDOW = (dt.datetime(2026, 3, 13, 21, 0), dt.datetime(2026, 3, 13, 22, 0))
DISPATCH_POINT = (-73.95, 40.70)
# Ranges of longitude and latitude.
SMALL_AREA = ((-74.00, -73.95), (40.65, 40.70))


def _pings(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_pings(spark, table(folder, "gps_pings"))


def _replay_slice(spark: SparkSession, folder: str) -> DataFrame:
    return slices.slice_minute(
        _pings(spark, folder), slices.sunday_weekday(REPLAY_AT.date()), REPLAY_AT.hour, REPLAY_AT.minute
    )


_SLICE_SQL = "SELECT * FROM gps_pings WHERE day_of_week = 6 AND hour = 21 AND minute = 41"


def slice_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pings of Friday (Sunday = 1) hours 21 and 22, every date."""
    return slices.slice_hours(_pings(spark, folder), 6, [21, 22])


SLICE_HOURS_SQL = "SELECT * FROM gps_pings WHERE day_of_week = 6 AND hour IN (21, 22)"


def bucket_by_second(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the 60 one-second buckets of the Friday 21:41 slice."""
    return slices.bucket_by_second(spark, _replay_slice(spark, folder))


BUCKET_BY_SECOND_SQL = f"""
SELECT CAST(s.second AS INTEGER) AS second, count(p.second) AS n_pings
FROM range(60) s(second) LEFT JOIN ({_SLICE_SQL}) p ON p.second = s.second
GROUP BY s.second
"""


def order_by_second(spark: SparkSession, folder: str) -> DataFrame:
    """The Friday 21:41 slice in replay order (second ascending)."""
    return slices.order_by_second(_replay_slice(spark, folder))


ORDER_BY_SECOND_SQL = _SLICE_SQL


def minute_of_week_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, rejected rows and the busiest second of every minute of the week."""
    pings = _pings(spark, folder)
    per_second = pings.groupBy("day_of_week", "hour", "minute", "second").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~slices.valid_microsecond()).alias("bad")
    )
    per_minute = per_second.groupBy("day_of_week", "hour", "minute").agg(
        F.sum("n").alias("n_pings"), F.sum("bad").alias("n_rejected"), F.max("n").alias("max_per_second")
    )
    return minute_of_week_grid(spark).join(per_minute, ["day_of_week", "hour", "minute"], "left").select(
        "day_of_week",
        "hour",
        "minute",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_pings", "n_rejected", "max_per_second")],
    )


MINUTE_OF_WEEK_LOAD_SQL = """
WITH g AS (SELECT CAST(d AS INTEGER) AS day_of_week, CAST(h AS INTEGER) AS hour, CAST(m AS INTEGER) AS minute
           FROM range(1, 8) a(d), range(24) b(h), range(60) c(m)),
s AS (SELECT day_of_week, hour, minute, second, count(*) AS n,
             count(*) FILTER (WHERE microsecond < 0 OR microsecond > 999999) AS bad
      FROM gps_pings GROUP BY ALL),
m AS (SELECT day_of_week, hour, minute, sum(n) AS n_pings, sum(bad) AS n_rejected, max(n) AS max_per_second FROM s GROUP BY ALL)
SELECT g.day_of_week, g.hour, g.minute, CAST(coalesce(n_pings, 0) AS BIGINT) AS n_pings,
  CAST(coalesce(n_rejected, 0) AS BIGINT) AS n_rejected, CAST(coalesce(max_per_second, 0) AS BIGINT) AS max_per_second
FROM g LEFT JOIN m USING (day_of_week, hour, minute)
"""

PING_CHECKS = ["repeated_key", "bad_microsecond", "null_profit", "negative_fare", "time_mismatch"]


def ping_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing each of five publishing checks; all five always present."""
    pings = _pings(spark, folder)
    secs = instant_seconds("timestamp")
    mismatch = (F.col("hour") != hour_of(secs)) | (F.col("minute") != minute_of(secs)) | (F.col("second") != second_of(secs))
    per_key = pings.groupBy("trip_id", "seq").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~slices.valid_microsecond()).alias("bad_microsecond"),
        F.count_if(F.col("total_profit").isNull()).alias("null_profit"),
        F.count_if(F.col("fare_amount") < 0).alias("negative_fare"),
        F.count_if(F.coalesce(mismatch, F.lit(False))).alias("time_mismatch"),
    )
    sums = per_key.agg(
        F.sum("n").alias("all_rows"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("repeated_key"),
        *[F.sum(c).alias(c) for c in PING_CHECKS[1:]],
    )
    return sums.select(
        "all_rows", F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("n")) for c in PING_CHECKS])).alias("r")
    ).select(
        F.col("r.check").alias("check"),
        F.coalesce("r.n", F.lit(0)).cast("long").alias("n_rows"),
        (F.coalesce("r.n", F.lit(0)) / F.col("all_rows")).alias("share"),
    )


PING_QUALITY_REPORT_SQL = """
WITH k AS (SELECT trip_id, seq, count(*) AS n FROM gps_pings GROUP BY ALL),
c AS (SELECT
  (SELECT count(*) FROM gps_pings) AS all_rows,
  (SELECT coalesce(sum(n), 0) FROM k WHERE n > 1) AS repeated_key,
  count(*) FILTER (WHERE microsecond < 0 OR microsecond > 999999) AS bad_microsecond,
  count(*) FILTER (WHERE total_profit IS NULL) AS null_profit,
  count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
  count(*) FILTER (WHERE hour <> hour(timestamp AT TIME ZONE 'UTC') OR minute <> minute(timestamp AT TIME ZONE 'UTC')
                     OR second <> second(timestamp AT TIME ZONE 'UTC')) AS time_mismatch
  FROM gps_pings)
SELECT "check", CAST(n AS BIGINT) AS n_rows, n / all_rows AS share FROM c
UNPIVOT (n FOR "check" IN (repeated_key, bad_microsecond, null_profit, negative_fare, time_mismatch))
"""


def _cells(df: DataFrame, size: float = 0.01) -> DataFrame:
    return df.where(finite("lon") & finite("lat")).withColumn(
        "cell_x", F.floor(F.col("lon") / size).cast("long")
    ).withColumn("cell_y", F.floor(F.col("lat") / size).cast("long"))


def ping_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    """Pings and distinct trips per 0.01-degree cell and stored hour."""
    return _cells(_pings(spark, folder)).groupBy("cell_x", "cell_y", "hour").agg(
        F.count(F.lit(1)).alias("n_pings"), F.count_distinct("trip_id").alias("n_trips")
    )


PING_GRID_DENSITY_SQL = """
SELECT CAST(floor(lon / 0.01) AS BIGINT) AS cell_x, CAST(floor(lat / 0.01) AS BIGINT) AS cell_y, hour,
  count(*) AS n_pings, count(DISTINCT trip_id) AS n_trips
FROM gps_pings WHERE isfinite(lon) AND isfinite(lat) GROUP BY ALL
"""


def trip_summary_from_pings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trip: counts, time span, end points and amounts from the stored pings."""
    pings = _pings(spark, folder)
    start = F.min(F.struct("seq", "lon", "lat", "fare_amount", "total_profit"))
    end = F.min(F.struct((-F.col("seq")).alias("neg_seq"), "lon", "lat"))
    s = pings.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.count_distinct("seq").alias("n_distinct_seq"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        start.alias("s"),
        end.alias("e"),
    )
    return s.select(
        "trip_id", "n_pings", "n_distinct_seq", "first_time", "last_time",
        F.col("s.lon").alias("start_lon"), F.col("s.lat").alias("start_lat"),
        F.col("e.lon").alias("end_lon"), F.col("e.lat").alias("end_lat"),
        F.col("s.fare_amount").alias("fare_amount"), F.col("s.total_profit").alias("total_profit"),
    )


TRIP_SUMMARY_FROM_PINGS_SQL = """
WITH a AS (SELECT trip_id, count(*) AS n_pings, count(DISTINCT seq) AS n_distinct_seq,
           min(timestamp) AS first_time, max(timestamp) AS last_time FROM gps_pings GROUP BY trip_id),
s AS (SELECT * FROM gps_pings QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY seq, lon, lat) = 1),
e AS (SELECT * FROM gps_pings QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY seq DESC, lon, lat) = 1)
SELECT a.trip_id, n_pings, n_distinct_seq, first_time, last_time, s.lon AS start_lon, s.lat AS start_lat,
  e.lon AS end_lon, e.lat AS end_lat, s.fare_amount, s.total_profit
FROM a JOIN s USING (trip_id) JOIN e USING (trip_id)
"""


def ping_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing offsets between each trip's first and last stored second.

    A gap starts after an offset whose successor is missing (and that is not
    the trip's last) and ends before an offset whose predecessor is missing
    (and that is not the trip's first).  Both are found with anti-joins on
    ``(trip_id, seq)``; only the gap boundaries, never a trip's full set of
    rows, are ranked to pair each start with its end.
    """
    seqs = _pings(spark, folder).select("trip_id", "seq").distinct()
    span = seqs.groupBy("trip_id").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    after = seqs.select("trip_id", (F.col("seq") + 1).alias("seq"))
    before = seqs.select("trip_id", (F.col("seq") - 1).alias("seq"))
    starts = after.join(seqs, ["trip_id", "seq"], "left_anti").join(span, "trip_id").where(F.col("seq") <= F.col("hi"))
    ends = before.join(seqs, ["trip_id", "seq"], "left_anti").join(span, "trip_id").where(F.col("seq") >= F.col("lo"))
    order = Window.partitionBy("trip_id").orderBy("seq")
    starts = starts.select("trip_id", F.col("seq").alias("gap_start"), F.row_number().over(order).alias("k"))
    ends = ends.select("trip_id", F.col("seq").alias("gap_end"), F.row_number().over(order).alias("k"))
    return starts.join(ends, ["trip_id", "k"]).select(
        "trip_id", "gap_start", (F.col("gap_end") - F.col("gap_start") + 1).alias("gap_length")
    )


PING_SEQUENCE_GAPS_SQL = """
WITH s AS (SELECT DISTINCT trip_id, seq FROM gps_pings),
l AS (SELECT trip_id, seq, lag(seq) OVER (PARTITION BY trip_id ORDER BY seq) AS prev FROM s)
SELECT trip_id, prev + 1 AS gap_start, seq - prev - 1 AS gap_length FROM l WHERE seq - prev > 1
"""


def _first_rows(pings: DataFrame) -> DataFrame:
    """Each trip's ``seq = 0`` row; for repeated trips the one with the smallest lon, then lat."""
    first = pings.where(F.col("seq") == 0).groupBy("trip_id").agg(
        F.min(F.struct("lon", "lat", "day_of_week", "hour", "fare_amount", "total_profit")).alias("r")
    )
    return first.select("trip_id", "r.*")


def ping_revenue_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, fares and profit per pickup weekday and hour, counting each trip once."""
    return _first_rows(_pings(spark, folder)).groupBy("day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("fare_amount").alias("sum_fare"),
        F.sum("total_profit").alias("sum_profit"),
        F.count_if(F.col("total_profit").isNull()).alias("n_null_profit"),
    )


PING_REVENUE_BY_HOUR_SQL = """
WITH f AS (SELECT * FROM gps_pings WHERE seq = 0 QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY lon, lat) = 1)
SELECT day_of_week, hour, count(*) AS n_trips, sum(fare_amount) AS sum_fare, sum(total_profit) AS sum_profit,
  count(*) FILTER (WHERE total_profit IS NULL) AS n_null_profit
FROM f GROUP BY ALL
"""


def nearest_pings(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ten trips passing closest to a dispatch point during Friday 21:41."""
    lon0, lat0 = DISPATCH_POINT
    s = _replay_slice(spark, folder).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    dist = haversine_m(F.lit(lon0), F.lit(lat0), F.col("lon"), F.col("lat"))
    nearest = s.groupBy("trip_id").agg(F.min(F.struct(dist.alias("distance_m"), "seq", "lon", "lat")).alias("b"))
    ranked = nearest.select("trip_id", "b.*").orderBy("distance_m", "trip_id").limit(top)
    w = Window.orderBy("distance_m", "trip_id")
    return ranked.select(F.row_number().over(w).alias("rank"), "trip_id", "seq", "lon", "lat", "distance_m")


NEAREST_PINGS_SQL = f"""
WITH s AS ({_SLICE_SQL} AND lon IS NOT NULL AND lat IS NOT NULL),
d AS (SELECT trip_id, seq, lon, lat,
  2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin((radians(lat) - radians(40.70)) / 2), 2)
      + cos(radians(40.70)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(-73.95)) / 2), 2)))) AS distance_m FROM s),
b AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY distance_m, seq) = 1)
SELECT CAST(row_number() OVER (ORDER BY distance_m, trip_id) AS INTEGER) AS rank, trip_id, seq, lon, lat, distance_m
FROM b ORDER BY distance_m, trip_id LIMIT 10
"""


def ping_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Per-trip step statistics between consecutive seconds, for trips with unique offsets.

    Consecutive rows are found by an equi-join of ``(trip_id, seq)`` to
    ``(trip_id, seq + 1)``, so no trip is gathered into one task.
    """
    pings = _pings(spark, folder).select("trip_id", "seq", "lon", "lat")
    repeated = pings.groupBy("trip_id", "seq").count().where(F.col("count") > 1).select("trip_id").distinct()
    unique = pings.join(repeated, "trip_id", "left_anti")
    nxt = unique.select("trip_id", (F.col("seq") - 1).alias("seq"), F.col("lon").alias("lon2"), F.col("lat").alias("lat2"))
    steps = unique.join(nxt, ["trip_id", "seq"]).select("trip_id", haversine_m("lon", "lat", "lon2", "lat2").alias("step"))
    return steps.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("n_steps"), F.sum("step").alias("path_m"), F.max("step").alias("max_step_m")
    ).withColumn("avg_kmh", F.col("path_m") / F.col("n_steps") * 3.6)


PING_SPEEDS_SQL = """
WITH r AS (SELECT trip_id FROM gps_pings GROUP BY trip_id, seq HAVING count(*) > 1),
u AS (SELECT trip_id, seq, lon, lat FROM gps_pings WHERE trip_id NOT IN (SELECT trip_id FROM r)),
s AS (SELECT a.trip_id,
  2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS step
  FROM u a JOIN u b ON a.trip_id = b.trip_id AND b.seq = a.seq + 1)
SELECT trip_id, count(*) AS n_steps, sum(step) AS path_m, max(step) AS max_step_m, sum(step) / count(*) * 3.6 AS avg_kmh
FROM s GROUP BY trip_id
"""


def write_ping_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the ping table split by weekday (twice, to show overwrite) and read it back."""
    out = out or run_dir(spark, "ping-table")
    pings = _pings(spark, folder)
    tables.write_pings(pings, out)
    tables.write_pings(pings, out)
    return tables.read_pings(spark, out)


WRITE_PING_TABLE_SQL = "SELECT * FROM gps_pings"


def decoded_messages(spark: SparkSession, sink: str) -> DataFrame:
    """Read a folder of published JSON lines back into typed message fields."""
    raw = spark.read.text(sink).select(F.col("value").cast("binary").alias("value"))
    return decode_frame(raw, "value").select(*[name for name, _ in EVENT_FIELDS])


def publish_minute(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """Publish Friday 21:41 moved to 2026-03-13 and return the messages decoded back."""
    sink = sink or run_dir(spark, "published")
    pub.publish_minute(_pings(spark, folder), REPLAY_AT, sink)
    return decoded_messages(spark, sink)


PUBLISH_MINUTE_SQL = f"""
SELECT vendor_id, CAST(epoch_ms(TIMESTAMP '2026-03-13') + (hour * 3600 + minute * 60 + second) * 1000 + microsecond // 1000 AS BIGINT) AS timestamp,
  lat, lon, day_of_week, fare_amount, tip_amount, total_profit
FROM ({_SLICE_SQL}) WHERE microsecond BETWEEN 0 AND 999999
"""


def publish_to_topic(
    spark: SparkSession, folder: str, topic: str = "vehicle_positions", sink: str | None = None, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Publish Friday 21:41 to a named topic and return the sink's records, decoded.

    The sink is a folder of records unless ``fmt`` and ``options`` name another.
    """
    sink = sink or run_dir(spark, "topic")
    pub.publish_minute(_pings(spark, folder), REPLAY_AT, sink, fmt, options, topic)
    held = spark.read.schema("topic string, value string").format(fmt).options(**(options or {})).load(sink)
    records = held.withColumn("value", F.col("value").cast("binary"))
    return decode_frame(records, "value").select("topic", *[name for name, _ in EVENT_FIELDS])


PUBLISH_TO_TOPIC_SQL = f"SELECT 'vehicle_positions' AS topic, * FROM ({PUBLISH_MINUTE_SQL})"


def publish_window(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """Publish every minute of 2026-03-13 21:00-22:00 UTC and return the messages decoded back."""
    sink = sink or run_dir(spark, "published")
    start, end = REPLAY_WINDOW
    pub.publish_window(spark, _pings(spark, folder), start, end, sink)
    return decoded_messages(spark, sink)


PUBLISH_WINDOW_SQL = """
SELECT vendor_id, CAST(epoch_ms(TIMESTAMP '2026-03-13') + (hour * 3600 + minute * 60 + second) * 1000 + microsecond // 1000 AS BIGINT) AS timestamp,
  lat, lon, day_of_week, fare_amount, tip_amount, total_profit
FROM gps_pings WHERE day_of_week = 6 AND hour = 21 AND microsecond BETWEEN 0 AND 999999
"""


def read_pings(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ping table with its declared schema and column order."""
    return _pings(spark, folder)


READ_PINGS_SQL = "SELECT * FROM gps_pings"


def slice_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pings of Friday 21:41 from every date (the replay slice, unordered)."""
    return _replay_slice(spark, folder)


SLICE_MINUTE_SQL = _SLICE_SQL


def encode_events(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON message text of every publishable ping of Friday 21:41, moved to 2026-03-13."""
    return pub.event_messages(_replay_slice(spark, folder), pub.day_start_millis(REPLAY_AT.date()))


def pings_in_area(spark: SparkSession, folder: str) -> DataFrame:
    """All stored pings of a small area over all dates, from a copy of the table laid out by place."""
    path = run_dir(spark, "pings-by-area")
    area_table.write_by_area(_pings(spark, folder), path)
    return area_table.pings_in_box(spark, path, *SMALL_AREA)


PINGS_IN_AREA_SQL = "SELECT * FROM gps_pings WHERE lon BETWEEN -74.00 AND -73.95 AND lat BETWEEN 40.65 AND 40.70"
