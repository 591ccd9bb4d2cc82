"""Parquet readers and writers for trips, zones, pings and topic records."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.geo import parse_geojson_outline
from ..session import is_file
from .schemas import (
    GEOJSON_SCHEMA,
    MESSAGE_SCHEMA,
    PING_COLUMNS,
    STEPS_PER_DEGREE,
    STORED_PING_SCHEMA,
    TRIP_SCHEMA,
    ZONE_TABLE_SCHEMA,
)

COORDINATES = ("lat", "lon")
MICROS = 1_000_000
# Columns that take more space with a dictionary: without one, Parquet stores whole numbers as differences from row to row.
WITHOUT_DICTIONARY = ("seq", "timestamp", "microsecond", "lat_steps", "lon_steps")


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Scan trip files with the declared 21-column schema (key plus 20 feed columns).

    Column names match without regard to case; a column missing from a file
    reads as NULL; nothing is cleaned, filtered or inferred.
    """
    return spark.read.schema(TRIP_SCHEMA).parquet(path)


def read_trip_feed(spark: SparkSession, path: str) -> DataFrame:
    """Trips of feed files that have no record key: ``trip_id`` is made from file and row.

    The key stays the same as long as a file keeps its path and content.  A
    ``trip_id`` found in the files is kept.
    """
    trips = read_trips(spark, path)
    key = F.coalesce("trip_id", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    return trips.select(key.alias("trip_id"), *trips.columns[1:])


def read_trip_archive(spark: SparkSession, path: str) -> DataFrame:
    """Trip files of all layouts under ``path`` as one table with the declared schema.

    Over the years, columns came and went, changed their type, place or letter
    case.  Files are grouped by the layout that their footers state, so there is
    one scan for each layout however many files there are, and filters still
    reach it.  A column that a file lacks is null, and so is a value that the
    declared type can't hold.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    paths = sorted(r["path"] for r in files.collect())
    if not paths:
        return spark.createDataFrame([], TRIP_SCHEMA)
    with ThreadPoolExecutor(16) as pool:
        layouts = list(pool.map(lambda file: spark.read.parquet(file).schema, paths))
    grouped: dict[str, tuple[StructType, list[str]]] = {}
    for file, layout in zip(paths, layouts, strict=True):
        grouped.setdefault(layout.json(), (layout, []))[1].append(file)
    return reduce(DataFrame.unionAll, [_as_declared(spark.read.schema(layout).parquet(*own)) for layout, own in grouped.values()])


def _as_declared(trips: DataFrame) -> DataFrame:
    present = {name.lower() for name in trips.columns}
    return trips.select(*[
        (F.col(f.name).try_cast(f.dataType) if f.name.lower() in present else F.lit(None).cast(f.dataType)).alias(f.name) for f in TRIP_SCHEMA
    ])


def read_zone_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Zone features of GeoJSON FeatureCollection files, in the form of ``read_zone_table``.

    The file is one JSON document; each geometry stays text until
    ``parse_zones`` reads it.
    """
    features = spark.read.schema(GEOJSON_SCHEMA).json(path, multiLine=True).select(F.inline("features"))
    return features.select(F.col("properties.LocationID").try_cast("int").alias("LocationID"), "properties.borough", "properties.zone", "geometry")


def read_zone_table(spark: SparkSession, path: str) -> DataFrame:
    """Zone features as stored, with the outline as GeoJSON geometry text."""
    return spark.read.schema(ZONE_TABLE_SCHEMA).parquet(path)


def parse_zones(zone_table: DataFrame) -> DataFrame:
    """Zone features with the outline parsed into nested polygons, rings and vertices.

    A Polygon becomes a one-polygon list and a MultiPolygon keeps its parts in
    order; NULL or unparseable geometry gives NULL.  Repeated ids are kept.
    """
    return zone_table.select(
        "LocationID", "borough", "zone", parse_geojson_outline("geometry").alias("geometry")
    )


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    return parse_zones(read_zone_table(spark, path))


def read_pings(spark: SparkSession, *paths: str, base_path: str | None = None) -> DataFrame:
    """Scan ping tables with their declared 14-column schema, in declared order.

    A table written split by ``day_of_week`` has that column as a folder
    partition; re-selecting restores the declared order.  Coordinates and times
    are read in either form, plain or as ``write_pings`` stores them.
    """
    reader = spark.read.schema(STORED_PING_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    values = {c: F.coalesce(c, F.col(f"{c}_steps") / STEPS_PER_DEGREE) for c in COORDINATES}
    values["timestamp"] = F.coalesce("timestamp", F.timestamp_micros(F.col("start_micros") + F.col("seq") * MICROS))
    return reader.parquet(*paths).withColumns(values).select(*PING_COLUMNS)


def write_pings(pings: DataFrame, path: str, mode: str = "overwrite", row_group_bytes: int = 16 * 1024 * 1024) -> None:
    """Replace the ping table at ``path``, or append to it, one sub-folder per ``day_of_week``.

    Each task sorts its own rows by (weekday, hour, minute) before writing,
    without a shuffle, so the Parquet row-group statistics let a minute
    slice skip most row groups of its weekday folder.  Row groups are kept
    small (16 MB) so pruning is fine-grained and each open writer holds
    little memory.

    Within a minute, the seconds of a trip stay together.  From one to the next
    a vehicle moves by nearly the same number of steps, which Parquet packs into
    a few bits, while doubles hardly compress.  So coordinates are stored as
    whole steps, and as doubles only where steps would change their value.  Times
    are stored as the time of the trip's second 0, which is the same in all its rows.
    """
    # Only the plain columns are sorted, as the others would take memory there.
    ordered = pings.select(*PING_COLUMNS).sortWithinPartitions("day_of_week", "hour", "minute", "trip_id", "seq")
    steps = {"start_micros": F.try_subtract(F.unix_micros("timestamp"), F.try_multiply("seq", F.lit(MICROS)))}
    for c in COORDINATES:
        whole = (F.col(c) * STEPS_PER_DEGREE).try_cast("long")
        # Zero stays a double, as it may be a negative one.
        steps[f"{c}_steps"] = F.when((whole / STEPS_PER_DEGREE == F.col(c)) & (F.col(c) != 0), whole)
    plain = {c: F.when(F.col(f"{c}_steps").isNull(), F.col(c)) for c in COORDINATES}
    plain["timestamp"] = F.when(F.col("start_micros").isNull(), F.col("timestamp"))
    writer = (
        ordered.withColumns(steps).withColumns(plain)
        .write.mode(mode)
        .option("parquet.block.size", row_group_bytes)
        .option("compression", "zstd")
        .option("parquet.writer.version", "PARQUET_2_0")
        .partitionBy("day_of_week")
    )
    for c in WITHOUT_DICTIONARY:
        writer = writer.option(f"parquet.enable.dictionary#{c}", "false")
    writer.parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Records of the position topic as a batch, with the consumer-record schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def file_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet", max_files: int | None = None):
    """A file stream over ``path``; a single file is watched through its folder.

    New files landing in the folder are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)
