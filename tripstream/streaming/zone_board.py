"""A live board of vehicle positions per zone and minute.

Each micro-batch adds its own counts, so the board can be read while the
stream runs, and a batch that is replayed after a failure replaces its counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.joins import bounded_broadcast
from ..operators.messages import decode_topic, with_minute
from ..operators.spatial import with_containing_features
from ..session import has_files

BOARD_SCHEMA = "LocationID int, minute_start long, n_positions long"


def zone_minutes(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct events per zone and minute; an event counts once in a zone of several outlines."""
    placed = with_containing_features(with_minute(events), zones.select("feature_id", "geometry"))
    each = placed.select("value", "minute_start", F.explode("feature_ids").alias("feature_id"))
    named = each.join(bounded_broadcast(zones.select("feature_id", "LocationID")), "feature_id")
    return named.groupBy("LocationID", "minute_start").agg(F.count_distinct("value").alias("n_positions"))


def start_zone_board(records: DataFrame, zones: DataFrame, board_path: str, checkpoint: str) -> StreamingQuery:
    """Count each distinct usable event of a topic stream on the board.

    No event is dropped for lateness, so the values seen so far stay in the
    stream's state, which grows with the number of distinct events.
    """
    events = decode_topic(records).where("ok").select("value", "timestamp", "lon", "lat").dropDuplicates(["value"])

    def add(batch: DataFrame, batch_id: int) -> None:
        zone_minutes(batch, zones).write.mode("overwrite").parquet(f"{board_path}/batch={batch_id}")

    return events.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_zone_board(spark: SparkSession, board_path: str) -> DataFrame:
    """The board as it stands; empty before the first batch."""
    if not has_files(spark, board_path):
        return spark.createDataFrame([], BOARD_SCHEMA)
    added = spark.read.schema(BOARD_SCHEMA).parquet(board_path)
    return added.groupBy("LocationID", "minute_start").agg(F.sum("n_positions").alias("n_positions"))
