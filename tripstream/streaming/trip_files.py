"""Continuous loading of trip files into a clean, keyed trip table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.timefn import duration_seconds
from ..operators.trips import month_bounds
from ..session import list_names
from ..sources.schemas import TRIP_SCHEMA
from ..sources.tables import file_stream

CLEAN_COLUMNS = [
    "trip_id", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
    "fare_amount", "tip_amount", "duration_seconds",
]


def trip_file_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Trip files as they land, read with the declared schema."""
    return file_stream(spark, path, TRIP_SCHEMA, "parquet", max_files)


def validate(trips: DataFrame, known_ids: DataFrame, month: dt.date) -> DataFrame:
    """Trips with ``reason`` NULL when clean, else the first rule broken."""
    lo, hi = month_bounds(month)
    pu = known_ids.select(F.col("LocationID").alias("PULocationID"), F.lit(True).alias("_pu"))
    do = known_ids.select(F.col("LocationID").alias("DOLocationID"), F.lit(True).alias("_do"))
    t = trips.join(pu, "PULocationID", "left").join(do, "DOLocationID", "left")
    p, q = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    d = duration_seconds(p, q)
    reason = (
        F.when(p.isNull() | q.isNull(), "null_time")
        .when((p < lo) | (p >= hi), "outside_month")
        .when(d < 0, "negative_duration")
        .when(F.col("_pu").isNull() | F.col("_do").isNull(), "unknown_zone")
    )
    return t.select(
        "*", reason.alias("reason"), d.alias("duration_seconds")
    ).drop("_pu", "_do")


def start_trip_loader(
    trips: DataFrame, known_ids: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str, month: dt.date
) -> StreamingQuery:
    """Validate each micro-batch of trip files and merge clean trips by ``trip_id``.

    Clean trips whose key is already in the table are skipped, so re-delivered
    records and replayed batches never add a row twice.  A batch writes into
    its own folder with overwrite, and reads only other batches' keys, so a
    replay after failure gives the same table.
    """
    spark = trips.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        checked = validate(batch, known_ids, month).persist()
        clean = checked.where(F.col("reason").isNull()).select(
            "trip_id",
            F.col("tpep_pickup_datetime").alias("pickup_datetime"),
            F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
            "PULocationID", "DOLocationID", "fare_amount", "tip_amount", "duration_seconds",
        ).dropDuplicates(["trip_id"])
        earlier = [n for n in list_names(spark, clean_path) if n.startswith("batch_id=") and n != f"batch_id={batch_id}"]
        if earlier:
            existing = spark.read.parquet(clean_path).where(F.col("batch_id") != batch_id).select("trip_id")
            clean = clean.join(existing, "trip_id", "left_anti")
        clean.write.mode("overwrite").parquet(f"{clean_path}/batch_id={batch_id}")
        checked.where(F.col("reason").isNotNull()).drop("duration_seconds").write.mode("overwrite").parquet(
            f"{quarantine_path}/batch_id={batch_id}"
        )
        checked.unpersist()

    return trips.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_clean_trips(spark: SparkSession, clean_path: str) -> DataFrame:
    return spark.read.parquet(clean_path).select(*CLEAN_COLUMNS)
