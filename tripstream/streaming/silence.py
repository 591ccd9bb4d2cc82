"""Alarms for topic partitions that fall silent.

What is kept between batches is when each partition was alive: spans of time
without a long pause in them, one more than there were silences.  Each batch
merges its records into the spans and stores them under its number, so a batch
that is run again after a failure starts from the same spans and raises the
same alarms.  Records may arrive in any order; a late one can close a silence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import list_names

SPANS = "partition int, first timestamp, last timestamp"
QUIET_SECONDS = 900


def _seconds_between(first: F.Column, last: F.Column) -> F.Column:
    return (F.unix_micros(last) - F.unix_micros(first)) / 1_000_000


def merged_spans(spans: DataFrame, quiet_seconds: int = QUIET_SECONDS) -> DataFrame:
    """Spans of each partition joined where the pause between them isn't too long."""
    order = Window.partitionBy("partition").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(_seconds_between(before, F.col("first")) > quiet_seconds, F.lit(True)).cast("int")
    numbered = spans.withColumn("opens", opens).withColumn("span", F.sum("opens").over(order))
    return numbered.groupBy("partition", "span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("span")


def silences(spans: DataFrame, quiet_seconds: int = QUIET_SECONDS) -> DataFrame:
    """The silences between merged spans: ``partition``, ``silent_from`` and ``silent_until``.

    A partition that is behind the newest record of all by more than
    ``quiet_seconds`` is silent still, with ``silent_until`` null.
    """
    newest = spans.agg(F.max("last").alias("newest"))
    after = F.lead("first").over(Window.partitionBy("partition").orderBy("first"))
    ends = spans.withColumn("silent_until", after).join(F.broadcast(newest))
    lasting = F.col("silent_until").isNotNull() | (_seconds_between(F.col("last"), F.col("newest")) > quiet_seconds)
    return ends.where(lasting).select("partition", F.col("last").alias("silent_from"), "silent_until")


def _latest(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The spans as of the last batch, or the last one before batch ``before``."""
    numbers = [int(n.removeprefix("batch=")) for n in list_names(spark, path) if n.startswith("batch=")]
    for number in sorted((n for n in numbers if before is None or n < before), reverse=True):
        if "_SUCCESS" in list_names(spark, f"{path}/batch={number}"):
            return spark.read.schema(SPANS).parquet(f"{path}/batch={number}")
    return spark.createDataFrame([], SPANS)


def start_silence_watch(records: DataFrame, folder: str, checkpoint: str, quiet_seconds: int = QUIET_SECONDS) -> StreamingQuery:
    """Watch a stream of topic records and store an alarm for every new silence under ``folder``.

    An alarm is raised in the first batch that shows the silence, while it
    lasts, and not again when it ends.
    """

    def watch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = _latest(spark, f"{folder}/spans", batch_id)
        # One row for each partition and stretch of time, however many records there are.
        stretch = F.floor(F.unix_micros("timestamp") / (quiet_seconds * 1_000_000))
        seen = batch.groupBy("partition", stretch.alias("stretch")).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
        path = f"{folder}/spans/batch={batch_id}"
        merged_spans(known.union(seen.select("partition", "first", "last")), quiet_seconds).coalesce(1).write.mode("overwrite").parquet(path)
        now = silences(spark.read.schema(SPANS).parquet(path), quiet_seconds)
        new = now.join(silences(known, quiet_seconds), ["partition", "silent_from"], "left_anti")
        new.coalesce(1).write.mode("overwrite").parquet(f"{folder}/alarms/batch={batch_id}")

    writer = records.select("partition", "timestamp").writeStream.foreachBatch(watch)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def raised_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Every alarm as it was raised, with the number of its batch."""
    return spark.read.schema("partition int, silent_from timestamp, silent_until timestamp, batch int").parquet(f"{folder}/alarms")


def current_silences(spark: SparkSession, folder: str, quiet_seconds: int = QUIET_SECONDS) -> DataFrame:
    """All silences known after the last batch."""
    return silences(_latest(spark, f"{folder}/spans"), quiet_seconds)
