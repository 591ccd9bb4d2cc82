"""Trip-level building blocks shared by the trip reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timefn import duration_seconds, floor_div, wall_epoch_micros
from .joins import bounded_broadcast


def distinct_trips(trips: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per trip_id (re-delivered records are identical copies).

    Project first so that only the needed columns are shuffled; partial
    aggregation drops map-side copies before the exchange.
    """
    cols = columns or trips.columns
    if "trip_id" not in cols:
        cols = ["trip_id"] + list(cols)
    return trips.select(*cols).dropDuplicates(["trip_id"])


def with_duration(trips: DataFrame, name: str = "d") -> DataFrame:
    return trips.withColumn(name, duration_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime"))


def ntz_literal(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def month_bounds(month_start: dt.date) -> tuple[Column, Column]:
    nxt = (month_start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return (
        ntz_literal(dt.datetime.combine(month_start, dt.time())),
        ntz_literal(dt.datetime.combine(nxt, dt.time())),
    )


def zone_boroughs(zones: DataFrame) -> DataFrame:
    """``LocationID -> borough``, one row per id.

    Features sharing an id are meant to share a borough; where they do not,
    the smallest name is taken so the result is deterministic.
    """
    return zones.groupBy("LocationID").agg(F.min("borough").alias("borough"))


def known_zone_ids(zones: DataFrame) -> DataFrame:
    return bounded_broadcast(zones.select("LocationID").distinct())


def minute_ceiling_micros(ts) -> Column:
    """Epoch microseconds of the first minute start at or after a wall-clock time."""
    m = wall_epoch_micros(ts)
    return floor_div(m + 59_999_999, 60_000_000) * 60_000_000
