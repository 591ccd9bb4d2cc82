"""Decoding raw position-topic records and shaping them into served rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codec import decode_frame
from ..functions.timefn import floor_div, minute_start_millis
from ..sources.schemas import EVENT_FIELDS, SERVED_COLUMNS

FIELD_NAMES = [name for name, _ in EVENT_FIELDS]


def decode_topic(records: DataFrame) -> DataFrame:
    """Topic records with ``broker_time``, ``reason``, ``ok`` and the decoded fields.

    Works on batch and streaming frames alike (native expressions only).
    """
    base = records.select("partition", "offset", F.col("timestamp").alias("broker_time"), "value")
    return decode_frame(base, "value")


def served_rows(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Usable records projected to the six served columns (plus any ``keep`` columns)."""
    return project_served(decoded.where(F.col("ok")), keep)


def project_served(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The six served columns; ``vendor_id`` and ``day_of_week`` are not served."""
    return events.select(*(keep or []), *SERVED_COLUMNS)


def with_minute(df: DataFrame, col: str = "timestamp") -> DataFrame:
    return df.withColumn("minute_start", minute_start_millis(col))


def event_date(col: str = "timestamp") -> F.Column:
    """UTC calendar date of an epoch-millisecond time, used to partition the served table."""
    return F.date_from_unix_date(floor_div(F.col(col), 86_400_000).cast("int"))
