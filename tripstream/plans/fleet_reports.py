"""Jobs for running the fleet: where vehicles pile up and which rides could share one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timefn import floor_div, wall_clock_from_epoch_seconds, wall_epoch_micros, wall_epoch_seconds
from ..operators import proximity
from ..operators.trips import distinct_trips
from ..session import cut_lineage, table
from ..sources import tables

HOUR_MICROS = 3_600_000_000
# Trips between the same zones can share a vehicle when picked up this close together.
POOLING_MICROS = 300_000_000


def zone_vehicle_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Departures and arrivals per zone and hour, with the running surplus of arrivals.

    A trip counts on each side that has both a zone and a time.  The running
    sum orders one row per hour of a zone, never its trips.
    """
    columns = ["PULocationID", "DOLocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime"]
    trips = distinct_trips(tables.read_trips(spark, table(folder, "trip_records")), ["trip_id", *columns])

    def side(zone: str, time: str, departures: int) -> F.Column:
        return F.struct(
            F.col(zone).alias("LocationID"), floor_div(wall_epoch_seconds(time), 3600).alias("hour"),
            F.lit(departures).alias("out"), F.lit(1 - departures).alias("into"),
        )

    ends = trips.select(F.inline(F.array(
        side("PULocationID", "tpep_pickup_datetime", 1), side("DOLocationID", "tpep_dropoff_datetime", 0)
    ))).dropna(subset=["LocationID", "hour"])
    hours = ends.groupBy("LocationID", "hour").agg(F.sum("out").alias("n_departures"), F.sum("into").alias("n_arrivals"))
    so_far = Window.partitionBy("LocationID").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hours.select(
        "LocationID", wall_clock_from_epoch_seconds(F.col("hour") * 3600).alias("hour_start"), "n_departures", "n_arrivals",
        F.sum(F.col("n_arrivals") - F.col("n_departures")).over(so_far).alias("balance"),
    )


ZONE_VEHICLE_BALANCE_SQL = """
WITH t AS (SELECT DISTINCT ON (trip_id) * FROM trip_records),
e AS (
  SELECT PULocationID AS LocationID, date_trunc('hour', tpep_pickup_datetime) AS hour_start, 1 AS o, 0 AS i FROM t
  UNION ALL SELECT DOLocationID, date_trunc('hour', tpep_dropoff_datetime), 0, 1 FROM t
),
h AS (
  SELECT LocationID, CAST(hour_start AS TIMESTAMP) AS hour_start, CAST(sum(o) AS BIGINT) AS n_departures, CAST(sum(i) AS BIGINT) AS n_arrivals
  FROM e WHERE LocationID IS NOT NULL AND hour_start IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(sum(n_arrivals - n_departures) OVER (PARTITION BY LocationID ORDER BY hour_start) AS BIGINT) AS balance FROM h
"""


def _numbered_runs(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Add ``run``: rows of ``keys`` in order of ``start`` share a number while the next starts soon after the last ``end``."""
    order = Window.partitionBy(*keys).orderBy(start)
    apart = F.coalesce((F.col(start) - F.lag(end).over(order) > POOLING_MICROS).cast("int"), F.lit(1))
    return rows.withColumn("apart", apart).withColumn("run", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def pooled_trip_savings(spark: SparkSession, folder: str) -> DataFrame:
    """The most rides each pair of zones could save if two trips shared a vehicle.

    Pickups that follow each other closely form a run, and pairing neighbours
    in a run of ``n`` trips saves ``n // 2`` rides, which no pairing beats.
    Runs are found within hours first and then joined across them, so a busy
    pair of zones is spread over many tasks; what is joined is bounded by the
    calendar, as runs lie more than the pooling time or an hour's edge apart.
    """
    columns = ["trip_id", "PULocationID", "DOLocationID", "tpep_pickup_datetime"]
    trips = distinct_trips(tables.read_trips(spark, table(folder, "trip_records")), columns).dropna()
    pair = ["PULocationID", "DOLocationID"]
    timed = trips.select(*pair, wall_epoch_micros("tpep_pickup_datetime").alias("at"))
    same_time = timed.groupBy(*pair, "at").agg(F.count("*").alias("n")).withColumn("hour", floor_div("at", HOUR_MICROS))
    in_hours = _numbered_runs(same_time, [*pair, "hour"], "at", "at").groupBy(*pair, "hour", "run").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.sum("n").alias("n")
    )
    runs = _numbered_runs(in_hours.drop("run"), pair, "first", "last").groupBy(*pair, "run").agg(F.sum("n").alias("n"))
    return runs.groupBy(*pair).agg(F.sum("n").alias("n_trips"), F.sum(floor_div("n", 2)).alias("n_saved"))


def nearest_free_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """For every trip start, the three nearest vehicles whose own trip ended within the hour before."""
    pings = tables.read_pings(spark, table(folder, "gps_pings")).select("trip_id", "seq", "timestamp", "lat", "lon")
    return proximity.nearest_free(proximity.trip_ends(pings))


def _taken_vehicles(trips: DataFrame) -> DataFrame:
    """Each trip ``(trip_id, date, pu, do, start, end)`` with the trip whose waiting vehicle it takes, or null.

    Vehicles wait in line.  A running count of arrivals less departures falls
    to a new low exactly when a trip finds none waiting, so those trips are
    known without going through the line, and the nth of the others takes the
    nth arrival.  A window holds what a zone sees in a day.
    """
    event = lambda zone, at, step: F.struct(F.col(zone).alias("zone"), F.col(at).alias("at"), F.lit(step).alias("step"))
    # At one moment trips leave first, as a vehicle must have arrived before.
    events = trips.select("trip_id", "date", F.inline(F.array(event("pu", "start", -1), event("do", "end", 1))))
    line = Window.partitionBy("date", "zone").orderBy("at", "step", "trip_id").rowsBetween(Window.unboundedPreceding, 0)
    counted = events.withColumns({"net": F.sum("step").over(line), "left": F.count_if(F.col("step") < 0).over(line), "arrived": F.count_if(F.col("step") > 0).over(line)})
    lows = counted.withColumn("unserved", -F.least(F.lit(0), F.min("net").over(line)))
    before = F.coalesce(F.lag("unserved").over(Window.partitionBy("date", "zone").orderBy("at", "step", "trip_id")), F.lit(0))
    placed = cut_lineage(lows.withColumn("served", F.col("unserved") == before))
    leaving = placed.where("step < 0").select("trip_id", "date", "zone", F.when(F.col("served"), F.col("left") - F.col("unserved")).alias("place"))
    waiting = placed.where("step > 0").select("date", "zone", F.col("arrived").alias("place"), F.col("trip_id").alias("previous_trip_id"))
    return leaving.join(waiting, ["date", "zone", "place"], "left").select("trip_id", "date", "previous_trip_id")


def vehicle_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's trips linked into runs of single vehicles, with as few vehicles as possible.

    A trip takes the vehicle that has waited longest in its pickup zone.  Runs
    are then numbered by jumping back over ever more trips at once.
    """
    columns = ["PULocationID", "DOLocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime"]
    trips = distinct_trips(tables.read_trips(spark, table(folder, "trip_records")), columns).dropna().select(
        "trip_id", F.to_date("tpep_pickup_datetime").alias("date"), F.col("PULocationID").alias("pu"), F.col("DOLocationID").alias("do"),
        wall_epoch_micros("tpep_pickup_datetime").alias("start"), wall_epoch_micros("tpep_dropoff_datetime").alias("end"),
    ).where("end >= start")
    linked = cut_lineage(_taken_vehicles(trips))
    runs = linked.select("*", F.coalesce("previous_trip_id", "trip_id").alias("back"), F.col("previous_trip_id").isNotNull().cast("int").alias("steps"))
    while True:
        further = runs.select(F.col("trip_id").alias("back"), F.col("back").alias("next"), F.col("steps").alias("more"))
        runs = cut_lineage(runs.join(further, "back").select("trip_id", "date", "previous_trip_id", F.col("next").alias("back"), (F.col("steps") + F.col("more")).alias("steps"), "more"))
        if runs.where("more > 0").isEmpty():
            return runs.select(
                "trip_id", F.col("date").alias("pickup_date"), F.col("back").alias("vehicle_id"), (F.col("steps") + 1).cast("int").alias("trip_no"), "previous_trip_id"
            )
        runs = runs.drop("more")
