"""Reports over trip records: data quality, revenue, demand and travel times.

Trips are de-duplicated by ``trip_id`` wherever a report counts trips, since
re-delivered records are identical copies.  Durations are floored drop-off
minus floored pickup epoch seconds, with wall-clock times read as UTC.  The
``*_SQL`` constants state each result in DuckDB SQL over the same tables and
serve as cross-checks in the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timefn import wall_clock_from_epoch_seconds
from ..operators.joins import bounded_broadcast
from ..operators.trips import (
    distinct_trips,
    known_zone_ids,
    minute_ceiling_micros,
    month_bounds,
    with_duration,
    zone_boroughs,
)
from ..session import run_dir, table
from ..sources import tables

# The month being loaded.
MONTH = dt.date(2026, 3, 1)

# Shared DuckDB fragments: de-duplicated trips with their duration.
_TRIPS_CTE = """
t AS (
  SELECT *,
    CAST(floor(epoch_us(tpep_dropoff_datetime) / 1000000.0) - floor(epoch_us(tpep_pickup_datetime) / 1000000.0) AS BIGINT) AS d
  FROM trip_records
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY trip_id) = 1
)"""


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_trips(spark, table(folder, "trip_records"))


def _zones(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_zone_table(spark, table(folder, "taxi_zones"))


TRIP_RULES = [
    "duplicate_record", "null_time", "negative_duration", "zero_duration", "over_one_day",
    "outside_month", "unknown_zone", "negative_fare", "null_tip", "zero_distance",
]


def trip_quality_report(spark: SparkSession, folder: str, month: dt.date = MONTH) -> DataFrame:
    """Rows breaking each validity rule, over all rows including repeats; all ten rules."""
    trips = with_duration(_trips(spark, folder))
    known = known_zone_ids(_zones(spark, folder))
    lo, hi = month_bounds(month)
    pu_known = known.select(F.col("LocationID").alias("PULocationID"), F.lit(True).alias("pu_known"))
    do_known = known.select(F.col("LocationID").alias("DOLocationID"), F.lit(True).alias("do_known"))
    flagged = trips.join(pu_known, "PULocationID", "left").join(do_known, "DOLocationID", "left")
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    both = pickup.isNotNull() & dropoff.isNotNull()
    rules = {
        "null_time": pickup.isNull() | dropoff.isNull(),
        "negative_duration": both & (F.col("d") < 0),
        "zero_duration": both & (F.col("d") == 0),
        "over_one_day": both & (F.col("d") > 86400),
        "outside_month": pickup.isNotNull() & ((pickup < lo) | (pickup >= hi)),
        "unknown_zone": F.col("pu_known").isNull() | F.col("do_known").isNull(),
        "negative_fare": F.col("fare_amount") < 0,
        "null_tip": F.col("tip_amount").isNull(),
        "zero_distance": F.col("trip_distance") == 0,
    }
    sums = flagged.agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_distinct("trip_id").alias("distinct_ids"),
        *[F.sum(F.when(c, 1).otherwise(0)).alias(n) for n, c in rules.items()],
    )
    counts = [F.struct(F.lit("duplicate_record").alias("rule"), (F.col("all_rows") - F.col("distinct_ids")).alias("n"))]
    counts += [F.struct(F.lit(n).alias("rule"), F.col(n).alias("n")) for n in rules]
    return sums.select("all_rows", F.explode(F.array(*counts)).alias("r")).select(
        F.col("r.rule").alias("rule"),
        F.coalesce(F.col("r.n"), F.lit(0)).cast("long").alias("n_rows"),
        (F.coalesce(F.col("r.n"), F.lit(0)) / F.col("all_rows")).alias("share"),
    )


TRIP_QUALITY_REPORT_SQL = """
WITH r AS (
  SELECT *,
    CAST(floor(epoch_us(tpep_dropoff_datetime) / 1000000.0) - floor(epoch_us(tpep_pickup_datetime) / 1000000.0) AS BIGINT) AS d
  FROM trip_records
), z AS (SELECT DISTINCT LocationID FROM taxi_zones),
c AS (
  SELECT count(*) AS all_rows,
    count(*) - count(DISTINCT trip_id) AS duplicate_record,
    count(*) FILTER (WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL) AS null_time,
    count(*) FILTER (WHERE d < 0) AS negative_duration,
    count(*) FILTER (WHERE d = 0) AS zero_duration,
    count(*) FILTER (WHERE d > 86400) AS over_one_day,
    count(*) FILTER (WHERE tpep_pickup_datetime < TIMESTAMP '2026-03-01' OR tpep_pickup_datetime >= TIMESTAMP '2026-04-01') AS outside_month,
    count(*) FILTER (WHERE PULocationID IS NULL OR DOLocationID IS NULL
       OR PULocationID NOT IN (SELECT LocationID FROM z) OR DOLocationID NOT IN (SELECT LocationID FROM z)) AS unknown_zone,
    count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
    count(*) FILTER (WHERE tip_amount IS NULL) AS null_tip,
    count(*) FILTER (WHERE trip_distance = 0) AS zero_distance
  FROM r
)
SELECT rule, CAST(n AS BIGINT) AS n_rows, n / all_rows AS share FROM c
UNPIVOT (n FOR rule IN (duplicate_record, null_time, negative_duration, zero_duration, over_one_day,
  outside_month, unknown_zone, negative_fare, null_tip, zero_distance))
"""


def classify_trips(trips: DataFrame, known: DataFrame, month: dt.date = MONTH) -> DataFrame:
    """Distinct trips with ``reason``: the first rule broken, or NULL when clean.

    Rules in order: 'null_time', 'outside_month', 'negative_duration', 'unknown_zone'.
    """
    lo, hi = month_bounds(month)
    pu_known = known.select(F.col("LocationID").alias("PULocationID"), F.lit(True).alias("_pu_known"))
    do_known = known.select(F.col("LocationID").alias("DOLocationID"), F.lit(True).alias("_do_known"))
    t = with_duration(trips, "_d").join(pu_known, "PULocationID", "left").join(do_known, "DOLocationID", "left")
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    reason = (
        F.when(pickup.isNull() | dropoff.isNull(), "null_time")
        .when((pickup < lo) | (pickup >= hi), "outside_month")
        .when(F.col("_d") < 0, "negative_duration")
        .when(F.col("_pu_known").isNull() | F.col("_do_known").isNull(), "unknown_zone")
    )
    return t.withColumn("reason", reason).drop("_d", "_pu_known", "_do_known")


def quarantine_trips(spark: SparkSession, folder: str, out: str | None = None, month: dt.date = MONTH) -> DataFrame:
    """Write clean trips and quarantined rows (with reason) to two tables; report each trip's outcome."""
    trips = distinct_trips(_trips(spark, folder))
    known = known_zone_ids(_zones(spark, folder))
    classified = classify_trips(trips, known, month)
    out = out or run_dir(spark, "trip-delivery")
    clean_path, quarantine_path = f"{out}/clean", f"{out}/quarantine"
    write_split(classified, clean_path, quarantine_path)
    clean = spark.read.parquet(clean_path).select("trip_id", F.lit(False).alias("quarantined"), F.lit(None).cast("string").alias("reason"))
    held = spark.read.parquet(quarantine_path).select("trip_id", F.lit(True).alias("quarantined"), "reason")
    return clean.unionByName(held)


def write_split(classified: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Clean rows to one table, quarantined rows with their reason to another."""
    classified.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    classified.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)


QUARANTINE_TRIPS_SQL = f"""
WITH {_TRIPS_CTE.strip()}, z AS (SELECT DISTINCT LocationID FROM taxi_zones),
c AS (
  SELECT trip_id, CASE
    WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'null_time'
    WHEN tpep_pickup_datetime < TIMESTAMP '2026-03-01' OR tpep_pickup_datetime >= TIMESTAMP '2026-04-01' THEN 'outside_month'
    WHEN d < 0 THEN 'negative_duration'
    WHEN PULocationID IS NULL OR DOLocationID IS NULL OR PULocationID NOT IN (SELECT LocationID FROM z)
      OR DOLocationID NOT IN (SELECT LocationID FROM z) THEN 'unknown_zone'
  END AS reason FROM t
)
SELECT trip_id, reason IS NOT NULL AS quarantined, reason FROM c
"""


def dedupe_trips(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trip_id with all 21 columns unchanged."""
    return distinct_trips(_trips(spark, folder))


DEDUPE_TRIPS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY trip_id) AS rn FROM trip_records
) WHERE rn = 1
"""


def late_trip_records(spark: SparkSession, folder: str, month: dt.date = MONTH) -> DataFrame:
    """Distinct trips picked up outside the loaded month, with the month they belong to."""
    lo, hi = month_bounds(month)
    t = distinct_trips(_trips(spark, folder), ["trip_id", "tpep_pickup_datetime"])
    p = F.col("tpep_pickup_datetime")
    return t.where(p.isNotNull() & ((p < lo) | (p >= hi))).select(
        "trip_id",
        p.alias("pickup_datetime"),
        F.trunc(F.to_date(p), "month").alias("pickup_month"),
        F.when(p < lo, "earlier").otherwise("later").alias("direction"),
    )


LATE_TRIP_RECORDS_SQL = f"""
WITH {_TRIPS_CTE.strip()}
SELECT trip_id, tpep_pickup_datetime AS pickup_datetime,
  CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
  CASE WHEN tpep_pickup_datetime < TIMESTAMP '2026-03-01' THEN 'earlier' ELSE 'later' END AS direction
FROM t WHERE tpep_pickup_datetime < TIMESTAMP '2026-03-01' OR tpep_pickup_datetime >= TIMESTAMP '2026-04-01'
"""


def od_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and mean non-negative duration per origin-destination pair."""
    t = with_duration(
        distinct_trips(
            _trips(spark, folder),
            ["PULocationID", "DOLocationID", "total_amount", "tpep_pickup_datetime", "tpep_dropoff_datetime"],
        )
    ).where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    return t.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("total_amount").alias("sum_total"),
        F.count_if(F.col("total_amount").isNull()).alias("n_null_total"),
        F.avg(F.when(F.col("d") >= 0, F.col("d"))).alias("avg_duration_s"),
    )


OD_MATRIX_SQL = f"""
WITH {_TRIPS_CTE.strip()}
SELECT PULocationID, DOLocationID, count(*) AS n_trips, sum(total_amount) AS sum_total,
  count(*) FILTER (WHERE total_amount IS NULL) AS n_null_total,
  avg(d) FILTER (WHERE d >= 0) AS avg_duration_s
FROM t WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY PULocationID, DOLocationID
"""


def borough_daily_revenue(spark: SparkSession, folder: str, month: dt.date = MONTH) -> DataFrame:
    """Daily revenue and tips per pickup borough for the month; 'Unmatched' for unknown zones."""
    lo, hi = month_bounds(month)
    t = distinct_trips(
        _trips(spark, folder), ["PULocationID", "tpep_pickup_datetime", "total_amount", "tip_amount"]
    ).where((F.col("tpep_pickup_datetime") >= lo) & (F.col("tpep_pickup_datetime") < hi))
    boroughs = bounded_broadcast(zone_boroughs(_zones(spark, folder))).withColumnRenamed("LocationID", "PULocationID")
    return (
        t.join(boroughs, "PULocationID", "left")
        .groupBy(F.coalesce("borough", F.lit("Unmatched")).alias("borough"), F.to_date("tpep_pickup_datetime").alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"),
            F.coalesce(F.sum("tip_amount"), F.lit(0.0)).alias("tips"),
        )
    )


BOROUGH_DAILY_REVENUE_SQL = f"""
WITH {_TRIPS_CTE.strip()},
b AS (SELECT LocationID, min(borough) AS borough FROM taxi_zones GROUP BY LocationID)
SELECT coalesce(b.borough, 'Unmatched') AS borough, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
  count(*) AS n_trips, coalesce(sum(total_amount), 0.0) AS revenue, coalesce(sum(tip_amount), 0.0) AS tips
FROM t LEFT JOIN b ON b.LocationID = t.PULocationID
WHERE tpep_pickup_datetime >= TIMESTAMP '2026-03-01' AND tpep_pickup_datetime < TIMESTAMP '2026-04-01'
GROUP BY 1, 2
"""


def tip_rate_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Tip-to-fare ratio and share of tipped trips for card-paid trips, per pickup zone."""
    t = distinct_trips(_trips(spark, folder), ["PULocationID", "payment_type", "fare_amount", "tip_amount"]).where(
        (F.col("payment_type") == 1)
        & F.col("PULocationID").isNotNull()
        & (F.col("fare_amount") > 0)
        & F.col("tip_amount").isNotNull()
    )
    return t.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("n_trips"),
        (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_rate"),
        F.avg(F.when(F.col("tip_amount") > 0, 1.0).otherwise(0.0)).alias("share_tipped"),
    )


TIP_RATE_BY_ZONE_SQL = f"""
WITH {_TRIPS_CTE.strip()}
SELECT PULocationID, count(*) AS n_trips, sum(tip_amount) / sum(fare_amount) AS tip_rate,
  avg(CASE WHEN tip_amount > 0 THEN 1.0 ELSE 0.0 END) AS share_tipped
FROM t WHERE payment_type = 1 AND PULocationID IS NOT NULL AND fare_amount > 0 AND tip_amount IS NOT NULL
GROUP BY PULocationID
"""


def payment_mix_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per vendor and payment type, with the share of the vendor's trips."""
    t = distinct_trips(_trips(spark, folder), ["VendorID", "payment_type"])
    counts = t.groupBy("VendorID", "payment_type").agg(F.count(F.lit(1)).alias("n_trips"))
    vendor = Window.partitionBy("VendorID")
    return counts.select(
        "VendorID", "payment_type", "n_trips", (F.col("n_trips") / F.sum("n_trips").over(vendor)).alias("share")
    )


PAYMENT_MIX_BY_VENDOR_SQL = f"""
WITH {_TRIPS_CTE.strip()},
c AS (SELECT VendorID, payment_type, count(*) AS n_trips FROM t GROUP BY ALL)
SELECT VendorID, payment_type, n_trips, n_trips / sum(n_trips) OVER (PARTITION BY VendorID) AS share FROM c
"""

DURATION_BUCKETS = [
    ("negative", None, 0),
    ("zero", 0, 1),
    ("1-59", 1, 60),
    ("60-299", 60, 300),
    ("300-899", 300, 900),
    ("900-1799", 900, 1800),
    ("1800-3599", 1800, 3600),
    ("3600-10799", 3600, 10800),
    ("10800-86399", 10800, 86400),
    ("day_or_more", 86400, None),
]


def trip_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per fixed duration bucket, all ten buckets, zeros included."""
    t = with_duration(distinct_trips(_trips(spark, folder), ["tpep_pickup_datetime", "tpep_dropoff_datetime"]))
    t = t.where(F.col("d").isNotNull())
    bucket = F.lit(None).cast("int")
    for i, (_, lo, hi) in reversed(list(enumerate(DURATION_BUCKETS, start=1))):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("d") >= lo)
        if hi is not None:
            cond = cond & (F.col("d") < hi)
        bucket = F.when(cond, F.lit(i)).otherwise(bucket)
    counts = t.groupBy(bucket.alias("bucket_order")).agg(F.count(F.lit(1)).alias("n"))
    labels = spark.createDataFrame(
        [(name, i) for i, (name, _, _) in enumerate(DURATION_BUCKETS, start=1)], "bucket string, bucket_order int"
    )
    return labels.join(counts, "bucket_order", "left").select(
        "bucket", "bucket_order", F.coalesce("n", F.lit(0)).cast("long").alias("n_trips")
    )


TRIP_DURATION_HISTOGRAM_SQL = f"""
WITH {_TRIPS_CTE.strip()},
b(bucket, bucket_order, lo, hi) AS (VALUES
  ('negative', 1, -9223372036854775807, 0), ('zero', 2, 0, 1), ('1-59', 3, 1, 60), ('60-299', 4, 60, 300),
  ('300-899', 5, 300, 900), ('900-1799', 6, 900, 1800), ('1800-3599', 7, 1800, 3600),
  ('3600-10799', 8, 3600, 10800), ('10800-86399', 9, 10800, 86400), ('day_or_more', 10, 86400, 9223372036854775807))
SELECT bucket, CAST(bucket_order AS INTEGER) AS bucket_order,
  (SELECT count(*) FROM t WHERE d >= b.lo AND d < b.hi) AS n_trips
FROM b
"""


def speed_outliers(spark: SparkSession, folder: str, max_mph: float = 90.0) -> DataFrame:
    """Trips whose metered distance over positive duration exceeds ``max_mph``."""
    t = with_duration(
        distinct_trips(_trips(spark, folder), ["trip_distance", "tpep_pickup_datetime", "tpep_dropoff_datetime"])
    ).where(F.col("trip_distance").isNotNull() & (F.col("d") > 0))
    mph = F.col("trip_distance") / (F.col("d") / 3600.0)
    return t.select("trip_id", "trip_distance", F.col("d").alias("duration_seconds"), mph.alias("mph")).where(
        F.col("mph") > max_mph
    )


SPEED_OUTLIERS_SQL = f"""
WITH {_TRIPS_CTE.strip()}
SELECT trip_id, trip_distance, d AS duration_seconds, trip_distance / (d / 3600.0) AS mph
FROM t WHERE trip_distance IS NOT NULL AND d > 0 AND trip_distance / (d / 3600.0) > 90
"""


def trips_in_progress(spark: SparkSession, folder: str, month: dt.date = MONTH) -> DataFrame:
    """Trips on the road at every minute start of the month (pickup <= m < drop-off).

    Each trip adds +1 at the first minute at or after its pickup and -1 at the
    first minute at or after its drop-off; a running sum over the month's
    minutes gives the curve.  Only the month's minute grid reaches one task.
    """
    month_lo = dt.datetime.combine(month, dt.time())
    month_hi = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    lo_us = int((month_lo - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    hi_us = int((dt.datetime.combine(month_hi, dt.time()) - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    t = distinct_trips(_trips(spark, folder), ["tpep_pickup_datetime", "tpep_dropoff_datetime"]).where(
        F.col("tpep_pickup_datetime").isNotNull()
        & F.col("tpep_dropoff_datetime").isNotNull()
        & (F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime"))
    )
    start = F.greatest(minute_ceiling_micros("tpep_pickup_datetime"), F.lit(lo_us))
    end = minute_ceiling_micros("tpep_dropoff_datetime")
    spans = t.select(start.alias("s"), end.alias("e")).where((F.col("s") < F.col("e")) & (F.col("s") < hi_us))
    deltas = (
        spans.select(F.explode(F.array(F.struct(F.col("s").alias("m"), F.lit(1).alias("v")), F.struct(F.col("e").alias("m"), F.lit(-1).alias("v")))).alias("x"))
        .select("x.*")
        .where(F.col("m") < hi_us)
        .groupBy("m")
        .agg(F.sum("v").alias("delta"))
    )
    n_minutes = (hi_us - lo_us) // 60_000_000
    grid = spark.range(n_minutes).select((F.lit(lo_us) + F.col("id") * 60_000_000).alias("m"))
    running = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(deltas, "m", "left")
        .select(
            wall_clock_from_epoch_seconds(F.call_function("div", F.col("m"), F.lit(1_000_000))).alias("minute_start"),
            F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long").alias("n_active"),
        )
    )


TRIPS_IN_PROGRESS_SQL = f"""
WITH {_TRIPS_CTE.strip()},
m AS (SELECT unnest(range(TIMESTAMP '2026-03-01', TIMESTAMP '2026-04-01', INTERVAL 1 MINUTE)) AS minute_start),
v AS (SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS q FROM t
      WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime)
SELECT m.minute_start, count(v.p) AS n_active
FROM m LEFT JOIN v ON v.p <= m.minute_start AND m.minute_start < v.q
GROUP BY m.minute_start
"""


def weekday_hour_profile(spark: SparkSession, folder: str, month: dt.date = MONTH) -> DataFrame:
    """Trips per weekday and hour over the month, and the average per matching date."""
    lo, hi = month_bounds(month)
    t = distinct_trips(_trips(spark, folder), ["tpep_pickup_datetime"]).where(
        (F.col("tpep_pickup_datetime") >= lo) & (F.col("tpep_pickup_datetime") < hi)
    )
    counts = t.groupBy(
        F.dayofweek("tpep_pickup_datetime").alias("day_of_week"), F.hour("tpep_pickup_datetime").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"))
    nxt = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    days = [month + dt.timedelta(days=i) for i in range((nxt - month).days)]
    per_weekday = {}
    for day in days:
        dow = (day.isoweekday() % 7) + 1
        per_weekday[dow] = per_weekday.get(dow, 0) + 1
    grid = spark.createDataFrame(
        [(dow, h, per_weekday[dow]) for dow in range(1, 8) for h in range(24)], "day_of_week int, hour int, n_days int"
    )
    return grid.join(counts, ["day_of_week", "hour"], "left").select(
        "day_of_week",
        "hour",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_trips"),
        (F.coalesce("n", F.lit(0)) / F.col("n_days")).alias("avg_per_day"),
    )


WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH {_TRIPS_CTE.strip()},
days AS (SELECT unnest(range(DATE '2026-03-01', DATE '2026-04-01', INTERVAL 1 DAY)) AS d),
nd AS (SELECT CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, count(*) AS n_days FROM days GROUP BY 1),
g AS (SELECT day_of_week, CAST(h AS INTEGER) AS hour, n_days FROM nd, range(24) r(h)),
c AS (SELECT CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS day_of_week, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS n
      FROM t WHERE tpep_pickup_datetime >= TIMESTAMP '2026-03-01' AND tpep_pickup_datetime < TIMESTAMP '2026-04-01' GROUP BY 1, 2)
SELECT g.day_of_week, g.hour, coalesce(c.n, 0) AS n_trips, coalesce(c.n, 0) / g.n_days AS avg_per_day
FROM g LEFT JOIN c USING (day_of_week, hour)
"""

CHARGE_COMPONENTS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "airport_fee", "cbd_congestion_fee",
]


def fare_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose total differs by at least half a cent from the sum of its nine charges."""
    t = distinct_trips(_trips(spark, folder), ["total_amount"] + CHARGE_COMPONENTS)
    for c in ["total_amount"] + CHARGE_COMPONENTS:
        t = t.where(F.col(c).isNotNull())
    total = F.col(CHARGE_COMPONENTS[0])
    for c in CHARGE_COMPONENTS[1:]:
        total = total + F.col(c)
    expected = F.round(total, 2)
    return (
        t.select("trip_id", "total_amount", expected.alias("expected"))
        .where(F.abs(F.col("total_amount") - F.col("expected")) >= 0.005)
        .select("trip_id", "total_amount", "expected", F.round(F.col("total_amount") - F.col("expected"), 2).alias("diff"))
    )


FARE_CONSISTENCY_CHECK_SQL = f"""
WITH {_TRIPS_CTE.strip()},
e AS (SELECT trip_id, total_amount,
  round(fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge + congestion_surcharge + airport_fee + cbd_congestion_fee, 2) AS expected
  FROM t WHERE total_amount IS NOT NULL AND fare_amount IS NOT NULL AND extra IS NOT NULL AND mta_tax IS NOT NULL
  AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL AND improvement_surcharge IS NOT NULL
  AND congestion_surcharge IS NOT NULL AND airport_fee IS NOT NULL AND cbd_congestion_fee IS NOT NULL)
SELECT trip_id, total_amount, expected, round(total_amount - expected, 2) AS diff FROM e
WHERE abs(total_amount - expected) >= 0.005
"""


def top_zones_by_revenue(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ten highest-earning pickup zones per borough (ties: smaller LocationID)."""
    boroughs = bounded_broadcast(zone_boroughs(_zones(spark, folder)))
    t = distinct_trips(_trips(spark, folder), ["PULocationID", "total_amount"])
    revenue = (
        t.join(boroughs.withColumnRenamed("LocationID", "PULocationID"), "PULocationID")
        .groupBy("borough", F.col("PULocationID").alias("LocationID"))
        .agg(F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"))
    )
    ranked = Window.partitionBy("borough").orderBy(F.desc("revenue"), "LocationID")
    return (
        revenue.select("borough", F.row_number().over(ranked).alias("rank"), "LocationID", "revenue")
        .where(F.col("rank") <= top)
    )


TOP_ZONES_BY_REVENUE_SQL = f"""
WITH {_TRIPS_CTE.strip()},
b AS (SELECT LocationID, min(borough) AS borough FROM taxi_zones GROUP BY LocationID),
r AS (SELECT b.borough, b.LocationID, coalesce(sum(total_amount), 0.0) AS revenue
      FROM t JOIN b ON b.LocationID = t.PULocationID GROUP BY 1, 2),
k AS (SELECT borough, CAST(row_number() OVER (PARTITION BY borough ORDER BY revenue DESC, LocationID) AS INTEGER) AS rank, LocationID, revenue FROM r)
SELECT * FROM k WHERE rank <= 10
"""


def zone_rolling_revenue(spark: SparkSession, folder: str, month: dt.date = MONTH, days: int = 7) -> DataFrame:
    """Trailing seven-day revenue and trips per pickup zone for each day of the month."""
    nxt = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    first = month - dt.timedelta(days=days - 1)
    last = nxt - dt.timedelta(days=1)
    t = distinct_trips(_trips(spark, folder), ["PULocationID", "tpep_pickup_datetime", "total_amount"]).where(
        F.col("PULocationID").isNotNull() & F.col("tpep_pickup_datetime").isNotNull()
    )
    day = F.to_date("tpep_pickup_datetime")
    daily = (
        t.where((day >= F.lit(first)) & (day <= F.lit(last)))
        .groupBy("PULocationID", day.alias("pickup_date"))
        .agg(F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"), F.count(F.lit(1)).alias("n"))
    )
    spread = daily.select(
        "PULocationID", "revenue", "n",
        F.explode(F.sequence(F.col("pickup_date"), F.date_add("pickup_date", days - 1))).alias("day"),
    ).where((F.col("day") >= F.lit(month)) & (F.col("day") <= F.lit(last)))
    sums = spread.groupBy("PULocationID", "day").agg(F.sum("revenue").alias("revenue_7d"), F.sum("n").alias("n_trips_7d"))
    zones = daily.select("PULocationID").distinct()
    grid = zones.select("PULocationID", F.explode(F.sequence(F.lit(month), F.lit(last))).alias("day"))
    return grid.join(sums, ["PULocationID", "day"], "left").select(
        "PULocationID",
        "day",
        F.coalesce("revenue_7d", F.lit(0.0)).alias("revenue_7d"),
        F.coalesce("n_trips_7d", F.lit(0)).cast("long").alias("n_trips_7d"),
    )


ZONE_ROLLING_REVENUE_SQL = f"""
WITH {_TRIPS_CTE.strip()},
daily AS (SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, coalesce(sum(total_amount), 0.0) AS revenue, count(*) AS n
  FROM t WHERE PULocationID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
  AND CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2026-02-23' AND DATE '2026-03-31' GROUP BY 1, 2),
zs AS (SELECT DISTINCT PULocationID FROM daily),
g AS (SELECT PULocationID, CAST(unnest(range(DATE '2026-03-01', DATE '2026-04-01', INTERVAL 1 DAY)) AS DATE) AS day FROM zs)
SELECT g.PULocationID, g.day, coalesce(sum(daily.revenue), 0.0) AS revenue_7d, coalesce(sum(daily.n), 0) AS n_trips_7d
FROM g LEFT JOIN daily ON daily.PULocationID = g.PULocationID AND daily.pickup_date BETWEEN g.day - INTERVAL 6 DAY AND g.day
GROUP BY 1, 2
"""


def zone_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups and fares per zone, wall-clock date and hour, with the zone's borough."""
    t = distinct_trips(_trips(spark, folder), ["PULocationID", "tpep_pickup_datetime", "fare_amount"]).where(
        F.col("PULocationID").isNotNull() & F.col("tpep_pickup_datetime").isNotNull()
    )
    counts = t.groupBy(
        "PULocationID",
        F.to_date("tpep_pickup_datetime").alias("pickup_date"),
        F.hour("tpep_pickup_datetime").alias("pickup_hour"),
    ).agg(F.count(F.lit(1)).alias("n_trips"), F.sum("fare_amount").alias("sum_fare"))
    boroughs = bounded_broadcast(zone_boroughs(_zones(spark, folder))).withColumnRenamed("LocationID", "PULocationID")
    return counts.join(boroughs, "PULocationID", "left").select(
        "PULocationID", "pickup_date", "pickup_hour", "borough", "n_trips", "sum_fare"
    )


ZONE_HOURLY_DEMAND_SQL = f"""
WITH {_TRIPS_CTE.strip()},
b AS (SELECT LocationID, min(borough) AS borough FROM taxi_zones GROUP BY LocationID)
SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
  b.borough, count(*) AS n_trips, sum(fare_amount) AS sum_fare
FROM t LEFT JOIN b ON b.LocationID = t.PULocationID
WHERE PULocationID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def od_median_duration(spark: SparkSession, folder: str, max_seconds: int = 10800) -> DataFrame:
    """Lower median and 90th percentile travel time per zone pair and pickup hour.

    Durations are whole seconds in ``[1, max_seconds]``, so each group is first
    reduced to a count per distinct duration (at most ``max_seconds`` rows)
    and the order statistics are read from running counts; a busy pair never
    brings all its trips into one task.
    """
    t = with_duration(
        distinct_trips(_trips(spark, folder), ["PULocationID", "DOLocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime"])
    ).where(
        F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull() & (F.col("d") >= 1) & (F.col("d") <= max_seconds)
    )
    key = ["PULocationID", "DOLocationID", "hour"]
    per_value = t.groupBy("PULocationID", "DOLocationID", F.hour("tpep_pickup_datetime").alias("hour"), "d").agg(
        F.count(F.lit(1)).alias("c")
    )
    return order_statistics(per_value, key, "d", "c", {"median_s": (1, 2), "p90_s": (9, 10)}).select(
        "PULocationID", "DOLocationID", "hour", "n_trips", "median_s", "p90_s"
    )


def order_statistics(per_value: DataFrame, key: list[str], value: str, count: str, wanted: dict) -> DataFrame:
    """Exact order statistics from ``(key, value, count)`` rows.

    ``wanted`` maps an output name to a fraction ``num/den``; the result is the
    value at position ``ceil(n * num / den)`` in ascending order.
    """
    running = Window.partitionBy(*key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*key)
    cum = per_value.select(
        *key, value, F.sum(count).over(running).alias("cum"), F.sum(count).over(whole).alias("n_trips")
    )
    aggs = []
    for name, (num, den) in wanted.items():
        pos = F.call_function("div", F.col("n_trips") * num + (den - 1), F.lit(den))
        aggs.append(F.min(F.when(F.col("cum") >= pos, F.col(value))).alias(name))
    return cum.groupBy(*key).agg(F.first("n_trips").cast("long").alias("n_trips"), *aggs)


OD_MEDIAN_DURATION_SQL = f"""
WITH {_TRIPS_CTE.strip()},
f AS (SELECT PULocationID, DOLocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, d FROM t
      WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND d BETWEEN 1 AND 10800),
r AS (SELECT *, row_number() OVER (PARTITION BY PULocationID, DOLocationID, hour ORDER BY d) AS rn,
      count(*) OVER (PARTITION BY PULocationID, DOLocationID, hour) AS n FROM f)
SELECT PULocationID, DOLocationID, hour, max(n) AS n_trips,
  max(d) FILTER (WHERE rn = (n + 1) // 2) AS median_s,
  max(d) FILTER (WHERE rn = (9 * n + 9) // 10) AS p90_s
FROM r GROUP BY 1, 2, 3
"""
